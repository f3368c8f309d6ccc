-- uses: labelled_sales
SELECT product_category,
       round(sum(net_sales))::DECIMAL(18, 0) AS revenue,
       sum(quantity)::DECIMAL(18, 2) AS units
FROM labelled_sales
GROUP BY ALL
