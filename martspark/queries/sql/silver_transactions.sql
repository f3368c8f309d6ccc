-- uses: line_outcomes
SELECT * EXCLUDE (_record_hash, preference, error_reason, is_valid, outcome, is_incomplete)
         REPLACE (CASE transaction_status WHEN 'COMPLETED' THEN 'Completed' ELSE 'Returned' END
                  AS transaction_status)
FROM line_outcomes
WHERE outcome = 'kept'
