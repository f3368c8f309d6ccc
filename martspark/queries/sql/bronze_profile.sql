-- uses: received_payloads, payload_columns
WITH fields AS (
    SELECT dataset,
           unnest(column_names) AS column_name,
           generate_subscripts(column_names, 1) AS place,
           len(column_names)::INT AS column_count
    FROM payload_columns
)
SELECT dataset,
       column_name,
       count(payload) AS row_count,
       column_count,
       count(payload) - count(payload[place]) AS null_count,
       count(DISTINCT payload[place]) AS distinct_count
FROM fields LEFT JOIN (SELECT DISTINCT * FROM received_payloads) USING (dataset)
GROUP BY ALL
