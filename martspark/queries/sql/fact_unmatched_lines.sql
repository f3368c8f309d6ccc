-- uses: gold_fact_sales
SELECT transaction_id, transaction_date, customer_id, region_id, sales_rep_id, net_sales_usd,
       transaction_date NOT BETWEEN DATE '2024-01-01' AND DATE '2027-12-31' AS no_calendar_day,
       NOT EXISTS (SELECT 1 FROM gold_dim_customer c
                   WHERE c.customer_id = t.customer_id
                     AND transaction_date >= effective_start_date
                     AND (effective_end_date IS NULL OR transaction_date < effective_end_date))
           AS no_customer_version,
       NOT EXISTS (SELECT 1 FROM erp_regions r WHERE r.region_id = t.region_id) AS no_region,
       NOT EXISTS (SELECT 1 FROM erp_sales_reps s WHERE s.sales_rep_id = t.sales_rep_id)
           AS no_sales_rep
FROM silver_transactions t
WHERE transaction_id NOT IN (SELECT sales_key FROM gold_fact_sales)
