-- uses: product_records
SELECT * EXCLUDE (feed, preference)
FROM product_records
WHERE feed = 'master'
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY updated_date DESC NULLS LAST, preference) = 1
