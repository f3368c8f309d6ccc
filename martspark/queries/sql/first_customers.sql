-- uses: customer_records
SELECT * EXCLUDE (feed, preference)
FROM customer_records
WHERE feed = 'master'
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY updated_date DESC NULLS LAST, preference) = 1
