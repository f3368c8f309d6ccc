-- uses: customer_records
WITH daily AS (
    SELECT *,
           coalesce(updated_date, created_date) AS record_day,
           to_json([customer_name, customer_type, customer_segment, country, state, city, region,
                    industry, sales_rep_id, customer_status])::VARCHAR AS attributes
    FROM customer_records
    WHERE record_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, record_day ORDER BY preference) = 1
), openers AS (
    SELECT *, lag(attributes) OVER (PARTITION BY customer_id ORDER BY record_day) AS earlier
    FROM daily
    QUALIFY earlier IS DISTINCT FROM attributes
)
SELECT customer_id, customer_name, customer_type, customer_segment, country, state, city, region,
       industry, sales_rep_id, customer_status,
       CASE WHEN earlier IS NULL AND created_date < record_day THEN created_date ELSE record_day END
           AS effective_start_date,
       lead(record_day) OVER (PARTITION BY customer_id ORDER BY record_day) AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM openers
