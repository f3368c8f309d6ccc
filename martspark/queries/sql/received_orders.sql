SELECT order_id,
       nullif(customer_id, '') AS customer_id,
       nullif(order_date, '') AS order_date,
       nullif(order_status, '') AS order_status,
       nullif(total_amount, '') AS total_amount,
       nullif(currency, '') AS currency,
       nullif(region_id, '') AS region_id,
       nullif(sales_rep_id, '') AS sales_rep_id,
       nullif(source_system, '') AS source_system,
       dt
FROM erp_orders
