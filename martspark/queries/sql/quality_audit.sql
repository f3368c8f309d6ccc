-- uses: line_outcomes
SELECT 'bronze_to_silver_transactions' AS job_name,
       DATE '2026-08-15' AS run_date,
       'SUCCESS' AS status,
       count(*) AS records_received,
       count(*) FILTER (outcome = 'kept') AS records_processed,
       count(*) FILTER (outcome = 'rejected') AS records_rejected,
       count(*) FILTER (preference = 2) AS duplicate_records,
       count(*) FILTER (outcome = 'duplicate') AS duplicates_removed,
       count(*) FILTER (is_incomplete) AS null_records,
       count(*) FILTER (NOT is_valid AND NOT is_incomplete) AS invalid_records,
       coalesce(sum(net_amount) FILTER (NOT is_valid), 0)::DECIMAL(18, 2) AS rejected_net
FROM line_outcomes
