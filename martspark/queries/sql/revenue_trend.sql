-- uses: labelled_sales
SELECT year_month AS month,
       round(sum(net_sales))::DECIMAL(18, 0) AS revenue,
       round(sum(profit_amount))::DECIMAL(18, 0) AS profit,
       count(DISTINCT order_id) AS orders
FROM labelled_sales
GROUP BY ALL
