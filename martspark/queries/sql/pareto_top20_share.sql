-- uses: mart_customer_segmentation
SELECT count(*) AS customers,
       count(*) // 5 AS top_customers,
       (sum(lifetime_revenue) FILTER (is_top))::DECIMAL(18, 2) AS top_revenue,
       sum(lifetime_revenue)::DECIMAL(18, 2) AS total_revenue,
       round((100 * top_revenue / nullif(total_revenue, 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS top20_revenue_share_pct
FROM (SELECT lifetime_revenue,
             row_number() OVER (ORDER BY lifetime_revenue DESC) <= count(*) OVER () // 5 AS is_top
      FROM mart_customer_segmentation)
