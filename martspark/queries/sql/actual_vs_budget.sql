-- uses: labelled_sales
WITH budget AS (
    SELECT strftime(day, '%Y-%m') AS year_month, (60000 * count(*))::DECIMAL(18, 2) AS budget_usd
    FROM generate_series(DATE '2024-01-01', DATE '2026-08-15', INTERVAL 1 DAY) AS days(day)
    GROUP BY ALL
), compared AS (
    SELECT year_month, budget_usd, coalesce(sum(net_sales), 0) AS revenue
    FROM budget LEFT JOIN labelled_sales USING (year_month)
    GROUP BY ALL
)
SELECT year_month,
       budget_usd,
       round(revenue)::DECIMAL(18, 0) AS actual,
       round(revenue - budget_usd)::DECIMAL(18, 0) AS variance,
       round((100 * (revenue - budget_usd) / budget_usd)::DECIMAL(30, 10), 2)::DOUBLE AS variance_pct
FROM compared
