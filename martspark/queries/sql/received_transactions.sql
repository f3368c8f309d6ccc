SELECT nullif(transaction_id, '') AS transaction_id,
       order_id,
       nullif(transaction_date, '') AS transaction_date,
       nullif(customer_id, '') AS customer_id,
       nullif(product_id, '') AS product_id,
       nullif(quantity, '') AS quantity,
       nullif(unit_price, '') AS unit_price,
       nullif(discount, '') AS discount,
       nullif(tax, '') AS tax,
       nullif(gross_amount, '') AS gross_amount,
       nullif(net_amount, '') AS net_amount,
       nullif(currency, '') AS currency,
       nullif(region_id, '') AS region_id,
       nullif(sales_rep_id, '') AS sales_rep_id,
       nullif(transaction_status, '') AS transaction_status,
       nullif(source_system, '') AS source_system,
       dt
FROM erp_transactions
