-- uses: silver_orders, silver_transactions
WITH sums AS (
    SELECT order_id, count(*) AS n, sum(net_amount) AS amount
    FROM silver_transactions
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id,
       order_status,
       total_amount AS header_total,
       coalesce(n, 0) AS line_count,
       coalesce(amount, 0)::DECIMAL(18, 2) AS lines_total,
       (header_total - lines_total)::DECIMAL(18, 2) AS difference,
       CASE WHEN header_total IS NULL THEN 'NO_HEADER'
            WHEN abs(difference) <= 0.01 THEN 'RECONCILED'
            WHEN line_count = 0 THEN 'NO_LINES'
            ELSE 'MISMATCH' END AS status
FROM silver_orders FULL JOIN sums USING (order_id)
