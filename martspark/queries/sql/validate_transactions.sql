-- uses: judged_lines
SELECT transaction_id, dt, _record_hash, error_reason, is_valid FROM judged_lines
