-- uses: gold_dim_customer
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY effective_start_date NULLS FIRST)::INT
           AS version_number,
       customer_name, region, state, customer_status,
       effective_start_date, effective_end_date, is_current
FROM gold_dim_customer
QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
