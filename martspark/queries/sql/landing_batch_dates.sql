SELECT file_path,
       try_cast(regexp_extract(file_path, 'dt=(\d{4}-\d\d-\d\d)', 1) AS DATE) AS dt,
       coalesce(starts_with(file_path, 'transactions/dt=' || dt::VARCHAR || '/'), false) AS folder_ok,
       (landed_at::DATE - dt)::INT AS days_late
FROM landing_files
WHERE starts_with(file_path, 'transactions/')
