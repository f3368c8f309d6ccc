-- uses: silver_transactions, gold_dim_customer
SELECT strftime(transaction_date, '%Y-%m') AS year_month,
       c.region AS customer_region,
       c.customer_segment,
       sum(net_sales_usd)::DECIMAL(18, 2) AS revenue_usd,
       count(*) AS line_items,
       count(DISTINCT t.customer_id) AS customers
FROM silver_transactions t
JOIN gold_dim_customer c ON c.customer_id = t.customer_id
    AND t.transaction_date >= c.effective_start_date
    AND t.transaction_date < coalesce(c.effective_end_date, DATE '9999-12-31')
GROUP BY ALL
