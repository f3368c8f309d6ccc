-- uses: judged_lines
SELECT row_number() OVER (ORDER BY count(*) DESC, error_reason)::INT AS position,
       error_reason,
       count(*) AS n
FROM judged_lines
WHERE NOT is_valid
GROUP BY error_reason
