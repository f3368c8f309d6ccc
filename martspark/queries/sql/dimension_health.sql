-- uses: gold_dim_customer, gold_dim_product
WITH versions AS (
    SELECT 'customer' AS dimension, customer_id AS id, customer_key AS surrogate,
           effective_start_date AS starts, effective_end_date AS ends, is_current
    FROM gold_dim_customer
    UNION ALL
    SELECT 'product', product_id, product_key, effective_start_date, effective_end_date, is_current
    FROM gold_dim_product
), chained AS (
    SELECT *,
           sum(is_current::INT) OVER (PARTITION BY dimension, id) AS current_versions,
           row_number() OVER history > 1 AND lag(ends) OVER history IS DISTINCT FROM starts AS broken
    FROM versions
    WINDOW history AS (PARTITION BY dimension, id ORDER BY starts NULLS FIRST)
)
SELECT dimension,
       count(DISTINCT id) AS ids,
       count(id) AS versions,
       count(DISTINCT id) FILTER (current_versions != 1) AS ids_without_one_current,
       count(DISTINCT id) - count(DISTINCT surrogate) AS ids_without_own_key,
       count(id) FILTER (broken) AS gaps_or_overlaps,
       count(id) FILTER (ends <= starts) AS empty_versions,
       count(id) FILTER (starts IS NULL) AS undated_versions
FROM (VALUES ('customer'), ('product')) dimensions(dimension)
LEFT JOIN chained USING (dimension)
GROUP BY dimension
