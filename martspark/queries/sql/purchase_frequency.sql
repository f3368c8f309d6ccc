-- uses: labelled_sales
SELECT CASE WHEN orders = 1 THEN '1 (one-off)'
            WHEN orders <= 3 THEN '2-3'
            WHEN orders <= 10 THEN '4-10'
            ELSE '10+' END AS frequency_band,
       count(*) AS customers,
       min(orders) AS min_orders
FROM (SELECT count(DISTINCT order_id) AS orders FROM labelled_sales GROUP BY customer_id)
GROUP BY ALL
