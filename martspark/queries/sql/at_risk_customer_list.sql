-- uses: mart_customer_segmentation
SELECT c.customer_id, c.customer_name, c.customer_status, c.sales_rep_id,
       last_purchase_date,
       (DATE '2026-08-15' - last_purchase_date)::INT AS days_quiet,
       s.lifetime_revenue, s.customer_segment_value
FROM (SELECT customer_key, max(transaction_date) AS last_purchase_date
      FROM gold_fact_sales
      GROUP BY customer_key)
JOIN mart_customer_segmentation s USING (customer_key)
JOIN gold_dim_customer c USING (customer_key)
WHERE c.is_current AND days_quiet >= 180
