-- uses: labelled_sales
WITH bought AS (
    SELECT customer_id, year_month, month_start FROM labelled_sales GROUP BY 1, 2, 3
    HAVING sum(net_sales) > 0
), months AS (
    SELECT b.year_month, b.month_start, count(*) AS buyers, count(p.customer_id) AS retained
    FROM bought b
    LEFT JOIN bought p ON p.customer_id = b.customer_id
        AND p.month_start = b.month_start - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT m.year_month,
       m.buyers,
       coalesce(p.buyers, 0) AS prior_buyers,
       m.retained,
       round((100 * m.retained / p.buyers)::DECIMAL(30, 10), 2)::DOUBLE AS retention_pct,
       round((100 * m.retained / m.buyers)::DECIMAL(30, 10), 2)::DOUBLE AS repeat_share_pct
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
