-- uses: labelled_sales
SELECT count(*) AS row_count,
       count(DISTINCT sales_key) AS distinct_sales,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products,
       count(DISTINCT region_id) AS regions,
       sum(net_sales)::DECIMAL(18, 2) AS net_revenue_usd,
       sum(profit_amount)::DECIMAL(18, 2) AS profit_usd,
       round((100 * profit_usd / nullif(net_revenue_usd, 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS margin_pct
FROM labelled_sales
