-- uses: labelled_sales
SELECT product_key, product_id, product_category, product_subcategory,
       sum(net_sales)::DECIMAL(18, 2) AS revenue_usd,
       sum(profit_amount)::DECIMAL(18, 2) AS profit_usd,
       sum(quantity)::DECIMAL(18, 2) AS units_sold,
       round((sum(gross_amount_usd) / nullif(sum(quantity), 0))::DECIMAL(30, 8), 2)::DECIMAL(18, 2)
           AS avg_selling_price,
       count(DISTINCT order_id) AS orders,
       count(*) AS line_items,
       round((100 * sum(net_sales) / nullif(sum(sum(net_sales)) OVER (), 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS revenue_contribution_pct
FROM labelled_sales
GROUP BY product_key, product_id, product_category, product_subcategory
