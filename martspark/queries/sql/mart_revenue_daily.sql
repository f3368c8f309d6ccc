-- uses: labelled_sales
SELECT date_key,
       transaction_date AS calendar_date,
       region_key, region_id, region_name, product_category, transaction_status,
       sum(net_sales)::DECIMAL(18, 2) AS revenue_usd,
       sum(profit_amount)::DECIMAL(18, 2) AS profit_usd,
       sum(quantity)::DECIMAL(18, 2) AS units_sold,
       count(DISTINCT order_id) AS orders,
       count(*) AS line_items
FROM labelled_sales
GROUP BY ALL
