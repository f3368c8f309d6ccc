-- uses: labelled_sales
WITH cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM labelled_sales GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', date_trunc('month', first_purchase_date), month_start)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       round((100 * active_customers / cohort_size)::DECIMAL(30, 10), 2)::DOUBLE AS active_pct,
       sum(net_sales)::DECIMAL(18, 2) AS revenue_usd
FROM labelled_sales JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
