-- uses: labelled_sales
SELECT year_month,
       count(DISTINCT customer_id) FILTER (cohort_month = year_month) AS new_customers,
       count(DISTINCT customer_id) AS total_active_customers
FROM labelled_sales
GROUP BY ALL
