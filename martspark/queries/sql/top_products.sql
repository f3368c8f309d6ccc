-- uses: labelled_sales
SELECT row_number() OVER (ORDER BY sum(net_sales) DESC, product_id)::INT AS position,
       product_id, product_name,
       sum(net_sales)::DECIMAL(18, 2) AS revenue,
       sum(quantity)::DECIMAL(18, 2) AS units
FROM labelled_sales
GROUP BY product_id, product_name
ORDER BY 1
LIMIT 10
