-- uses: mart_customer_segmentation
SELECT customer_segment_value,
       count(*) AS customers,
       round(sum(m.lifetime_revenue))::DECIMAL(18, 0) AS lifetime_revenue,
       round((100 * sum(m.lifetime_revenue) / nullif(sum(sum(m.lifetime_revenue)) OVER (), 0))
           ::DECIMAL(30, 10), 2)::DOUBLE AS share_pct
FROM mart_customer_segmentation m
GROUP BY customer_segment_value
