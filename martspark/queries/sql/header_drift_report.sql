-- uses: source_files, payload_columns
WITH layouts AS (
    SELECT dataset,
           list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line != '')[1] AS header,
           count(*) AS files,
           min(landed_at)::DATE AS first_seen,
           max(landed_at)::DATE AS last_seen
    FROM source_files
    WHERE is_data AND dataset IN ('transaction', 'order', 'customer', 'product')
    GROUP BY ALL
), compared AS (
    SELECT *,
           string_split(header, ',') AS sent,
           list_filter(list_distinct(sent), lambda n: NOT list_contains(column_names, n)) AS added,
           list_filter(column_names, lambda n: NOT list_contains(sent, n)) AS lacking
    FROM layouts JOIN payload_columns USING (dataset)
    WHERE header IS NOT NULL
)
SELECT dataset, header, files, first_seen, last_seen,
       coalesce(array_to_string(list_sort(added), ','), '') AS added_columns,
       coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_columns,
       sent = column_names AS is_standard
FROM compared
