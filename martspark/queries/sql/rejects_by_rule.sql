-- uses: judged_lines
WITH rules AS (
    SELECT bucket, pattern, printf('DQ_%03d', unnest(numbers)) AS rule_id
    FROM (VALUES ('completeness', [1, 2, 3, 4, 5], 'DQ_00[1-5]'),
                 ('validity', [6, 7, 8], 'DQ_00[6-8]'),
                 ('domain', [9, 10], 'DQ_009|DQ_010'),
                 ('referential_integrity', [11, 12], 'DQ_01[12]')) AS b(bucket, numbers, pattern)
)
SELECT rule_id,
       bucket,
       (SELECT count(*) FROM judged_lines WHERE contains(error_reason, rule_id)) AS failed_rows,
       (SELECT count(*) FROM judged_lines WHERE NOT is_valid AND regexp_matches(error_reason, pattern))
           AS bucket_rows
FROM rules
