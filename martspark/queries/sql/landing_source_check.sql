-- uses: source_files
SELECT dataset, folder,
       count(*) FILTER (is_data) AS data_files,
       count(*) FILTER (NOT is_data) AS ignored_files,
       coalesce(sum(strlen(content)) FILTER (is_data), 0)::BIGINT AS total_bytes,
       data_files = 0 AS is_empty
FROM source_files
GROUP BY dataset, folder
