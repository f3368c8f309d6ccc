-- uses: labelled_sales
SELECT customer_key, customer_id, customer_name,
       sum(net_sales)::DECIMAL(18, 2) AS lifetime_revenue,
       CASE WHEN sum(net_sales) > 100000 THEN 'High Value'
            WHEN sum(net_sales) > 25000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment_value
FROM labelled_sales
GROUP BY ALL
