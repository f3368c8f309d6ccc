-- uses: labelled_sales
SELECT row_number() OVER (ORDER BY sum(net_sales) DESC, customer_id)::INT AS position,
       customer_id, customer_name,
       sum(net_sales)::DECIMAL(18, 2) AS revenue,
       count(DISTINCT order_id) AS orders
FROM labelled_sales
GROUP BY customer_id, customer_name
ORDER BY 1
LIMIT 10
