WITH days AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM erp_transactions
), volumes AS (
    SELECT d.dt,
           count(t.dt) AS rows_received,
           count(*) FILTER (regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d')
                            AND try_cast(transaction_date AS DATE) < d.dt) AS late_rows
    FROM days d LEFT JOIN erp_transactions t ON t.dt = d.dt
    GROUP BY d.dt
), compared AS (
    SELECT *,
           (SELECT if(count(*) = 4, avg(e.rows_received), NULL)
            FROM volumes e WHERE v.dt - e.dt IN (7, 14, 21, 28)) AS expected_rows
    FROM volumes v
)
SELECT *,
       CASE WHEN rows_received = 0 THEN 'MISSING'
            WHEN 2 * rows_received < expected_rows THEN 'LOW'
            WHEN rows_received > 2 * expected_rows THEN 'HIGH'
            ELSE 'OK' END AS alert
FROM compared
