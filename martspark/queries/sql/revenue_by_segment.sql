-- uses: labelled_sales
SELECT customer_segment,
       round(sum(net_sales))::DECIMAL(18, 0) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM labelled_sales
GROUP BY ALL
