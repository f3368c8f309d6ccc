-- uses: judged_lines
SELECT *,
       CASE WHEN NOT is_valid THEN 'rejected'
            WHEN preference = min(preference) OVER (PARTITION BY transaction_id, is_valid)
            THEN 'kept'
            ELSE 'duplicate' END AS outcome,
       regexp_matches(error_reason, 'DQ_00[1-5]') AS is_incomplete
FROM judged_lines
