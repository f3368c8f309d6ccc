-- uses: gold_dim_customer, gold_dim_product
SELECT *,
       round((current_rows / nullif(total_versions, 0))::DECIMAL(30, 12), 4)::DOUBLE AS current_share
FROM (SELECT 'customer' AS dimension,
             (SELECT count(*) FROM customer_changes WHERE action = 'split') AS closed,
             (SELECT count(*) FROM customer_changes WHERE action IN ('split', 'insert')) AS opened,
             count(*) AS total_versions,
             count(*) FILTER (is_current) AS current_rows,
             count(DISTINCT customer_id) AS distinct_ids
      FROM gold_dim_customer
      UNION ALL
      SELECT 'product' AS dimension,
             (SELECT count(*) FROM product_changes WHERE action = 'split') AS closed,
             (SELECT count(*) FROM product_changes WHERE action IN ('split', 'insert')) AS opened,
             count(*) AS total_versions,
             count(*) FILTER (is_current) AS current_rows,
             count(DISTINCT product_id) AS distinct_ids
      FROM gold_dim_product)
