-- uses: typed_lines
SELECT * EXCLUDE (preference) FROM typed_lines
