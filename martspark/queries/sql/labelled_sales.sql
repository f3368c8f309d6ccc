-- uses: gold_fact_sales
SELECT f.*,
       strftime(transaction_date, '%Y-%m') AS year_month,
       date_trunc('month', transaction_date)::DATE AS month_start,
       min(transaction_date) OVER (PARTITION BY f.customer_key) AS first_purchase_date,
       strftime(first_purchase_date, '%Y-%m') AS cohort_month,
       c.customer_id, c.customer_name, c.customer_segment, c.customer_type, c.customer_status,
       c.country,
       p.product_id, p.product_name, p.product_category, p.product_subcategory,
       r.region_id, r.region_name, r.territory
FROM gold_fact_sales f
JOIN gold_dim_customer c ON c.customer_key = f.customer_key AND c.is_current
JOIN gold_dim_product p ON p.product_key = f.product_key AND p.is_current
JOIN gold_dim_region r ON r.region_key = f.region_key
