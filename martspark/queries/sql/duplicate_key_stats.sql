-- uses: received_payloads
WITH per_key AS (
    SELECT dataset, payload[1] AS natural_key, count(*) AS copies, count(DISTINCT payload) AS variants
    FROM received_payloads
    GROUP BY ALL
)
SELECT dataset,
       coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       (raw_rows - coalesce(sum(variants), 0))::BIGINT AS exact_repeats,
       coalesce(sum(variants) FILTER (natural_key IS NULL), 0)::BIGINT AS null_key_rows,
       count(natural_key) AS distinct_keys,
       count(natural_key) FILTER (variants > 1) AS repeated_keys,
       raw_rows - exact_repeats - null_key_rows - distinct_keys AS surplus_rows
FROM (VALUES ('transaction'), ('order'), ('customer'), ('product')) AS wanted(dataset)
LEFT JOIN per_key USING (dataset)
GROUP BY dataset
