-- uses: line_outcomes
SELECT dt AS run_date,
       row_number() OVER (ORDER BY dt DESC)::INT AS recency,
       count(outcome) AS records_received,
       count(*) FILTER (outcome = 'kept') AS records_processed,
       count(*) FILTER (outcome = 'rejected') AS records_rejected,
       count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
       count(*) FILTER (is_incomplete) AS null_records,
       count(*) FILTER (NOT is_valid AND NOT is_incomplete) AS invalid_records
FROM (SELECT DISTINCT dt FROM erp_transactions) LEFT JOIN line_outcomes USING (dt)
GROUP BY dt
ORDER BY dt DESC
LIMIT 5
