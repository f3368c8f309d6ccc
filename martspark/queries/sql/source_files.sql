-- uses: source_folders
SELECT *, content != '' AND NOT regexp_matches(file_path, '/[_.][^/]*$') AS is_data
FROM source_folders LEFT JOIN landing_files ON starts_with(file_path, folder || '/')
