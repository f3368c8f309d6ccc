-- uses: gold_fact_sales
SELECT date_key, customer_key,
       count(*) AS line_items,
       sum(net_sales)::DECIMAL(18, 2) AS revenue_usd
FROM gold_fact_sales
GROUP BY ALL
