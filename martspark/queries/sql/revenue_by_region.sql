-- uses: labelled_sales
SELECT region_name,
       round(sum(net_sales))::DECIMAL(18, 0) AS revenue,
       round((100 * sum(net_sales) / nullif(sum(sum(net_sales)) OVER (), 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS share_pct
FROM labelled_sales
GROUP BY region_name
