SELECT feed,
       nullif(customer_id, '') AS customer_id,
       nullif(customer_name, '') AS customer_name,
       nullif(customer_type, '') AS customer_type,
       nullif(customer_segment, '') AS customer_segment,
       nullif(country, '') AS country,
       nullif(state, '') AS state,
       nullif(city, '') AS city,
       nullif(region, '') AS region,
       nullif(industry, '') AS industry,
       nullif(sales_rep_id, '') AS sales_rep_id,
       nullif(customer_status, '') AS customer_status,
       nullif(created_date, '') AS created_date,
       nullif(updated_date, '') AS updated_date
FROM (SELECT 'master' AS feed, * FROM erp_customers
      UNION ALL
      SELECT 'update' AS feed, * FROM erp_customer_updates)
