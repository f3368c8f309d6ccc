-- uses: labelled_sales
SELECT year_month,
       if(cohort_month = year_month, 'New', 'Existing') AS cohort,
       round(sum(net_sales))::DECIMAL(18, 0) AS revenue
FROM labelled_sales
GROUP BY ALL
