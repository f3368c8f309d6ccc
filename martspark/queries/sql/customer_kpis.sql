-- uses: labelled_sales
WITH buyers AS (
    SELECT year_month, customer_id, customer_status, cohort_month, sum(net_sales) AS revenue
    FROM labelled_sales
    WHERE year_month = (SELECT max(year_month) FROM labelled_sales WHERE year_month < '2026-08')
    GROUP BY ALL
)
SELECT max(b.year_month) AS year_month,
       count(*) AS total_customers,
       count(*) FILTER (customer_status = 'ACTIVE') AS active_customers,
       count(*) FILTER (cohort_month = b.year_month) AS new_customers_last_month,
       count(*) FILTER (cohort_month < b.year_month AND revenue > 0) AS returning_customers,
       round((sum(revenue) / nullif(count(*) FILTER (revenue > 0), 0))::DECIMAL(30, 8), 2)
           ::DECIMAL(18, 2) AS avg_revenue_per_customer
FROM buyers b
