-- uses: gold_fact_sales
SELECT strftime(d, '%Y%m%d')::INT AS date_key,
       d AS calendar_date,
       day(d)::INT AS day,
       dayname(d) AS day_name,
       isodow(d)::INT AS day_of_week,
       week(d)::INT AS week,
       month(d)::INT AS month,
       monthname(d) AS month_name,
       quarter(d)::INT AS quarter,
       year(d)::INT AS year,
       strftime(d, '%Y-%m') AS year_month,
       isodow(d) > 5 AS is_weekend,
       ((month(d) + 8) % 12 + 1)::INT AS fiscal_month,
       ((quarter(d) + 2) % 4 + 1)::INT AS fiscal_quarter,
       (year(d) - (month(d) < 4)::INT)::INT AS fiscal_year,
       count(sales_key) AS line_items,
       coalesce(sum(net_sales), 0)::DECIMAL(18, 2) AS revenue_usd,
       coalesce(sum(sum(net_sales)) OVER (PARTITION BY year(d), month(d) ORDER BY d), 0)
           ::DECIMAL(18, 2) AS month_to_date_usd,
       (60000 * day(d))::DECIMAL(18, 2) AS budget_to_date_usd
FROM (SELECT moment::DATE AS d
      FROM generate_series(DATE '2024-01-01', DATE '2026-08-15', INTERVAL 1 DAY) days(moment))
LEFT JOIN gold_fact_sales ON transaction_date = d
GROUP BY d
