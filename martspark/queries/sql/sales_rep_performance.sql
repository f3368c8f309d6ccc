-- uses: gold_fact_sales
SELECT *, rank() OVER (PARTITION BY region_id ORDER BY revenue_usd DESC)::INT AS region_rank
FROM (SELECT sales_rep_id, sales_rep_name, region_id,
             coalesce(sum(net_sales), 0)::DECIMAL(18, 2) AS revenue_usd,
             coalesce(sum(profit_amount), 0)::DECIMAL(18, 2) AS profit_usd,
             count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_key) AS customers
      FROM gold_dim_sales_rep LEFT JOIN gold_fact_sales USING (sales_rep_key)
      GROUP BY ALL)
