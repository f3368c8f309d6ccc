-- uses: bronze_lines
SELECT row_number() OVER (ORDER BY dt) - 1 AS version,
       *,
       rows_read - rows_written AS rows_skipped,
       sum(rows_written) OVER (ORDER BY dt)::BIGINT AS table_rows
FROM (SELECT dt,
             count(*) AS rows_read,
             (SELECT count(*) FROM bronze_lines b WHERE b.dt = t.dt) AS rows_written
      FROM erp_transactions t
      GROUP BY dt)
