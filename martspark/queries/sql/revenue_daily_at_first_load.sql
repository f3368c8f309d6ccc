-- uses: judged_lines_at_first_load, first_customers, first_products
WITH kept AS (
    SELECT *
    FROM judged_lines_at_first_load
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY preference) = 1
)
SELECT transaction_date AS calendar_date, t.region_id, product_category,
       if(t.transaction_status = 'RETURNED', 'Returned', 'Completed') AS transaction_status,
       sum(net_sales_usd)::DECIMAL(18, 2) AS revenue_usd,
       sum(round(net_sales_usd - quantity::DECIMAL(19, 2) * cost, 2))::DECIMAL(18, 2) AS profit_usd,
       sum(quantity)::DECIMAL(18, 2) AS units_sold,
       count(DISTINCT order_id) AS orders,
       count(*) AS line_items
FROM kept t
JOIN first_products USING (product_id)
JOIN first_customers c USING (customer_id)
WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31'
  AND transaction_date >= c.created_date
  AND t.region_id IN (SELECT region_id FROM erp_regions)
  AND t.sales_rep_id IN (SELECT sales_rep_id FROM erp_sales_reps)
GROUP BY ALL
