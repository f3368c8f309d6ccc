-- uses: silver_transactions
SELECT count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_txns,
       count(*) FILTER (customer_id IS NULL) AS null_customer,
       count(*) FILTER (net_sales_usd IS NULL) AS null_net_sales,
       count(*) FILTER (quantity < 0) AS negative_qty,
       sum(net_sales_usd)::DECIMAL(18, 2) AS net_sales_usd
FROM silver_transactions
