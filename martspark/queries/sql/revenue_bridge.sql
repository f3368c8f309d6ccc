-- uses: labelled_sales
WITH months AS (
    SELECT customer_key, month_start, year_month = cohort_month AS is_new, sum(net_sales) AS amount
    FROM labelled_sales
    GROUP BY ALL
), carried AS (
    SELECT customer_key, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, amount AS earlier
    FROM months
)
SELECT strftime(month_start, '%Y-%m') AS year_month,
       coalesce(sum(earlier), 0)::DECIMAL(18, 2) AS prior_revenue_usd,
       coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(18, 2) AS new_usd,
       coalesce(sum(amount) FILTER (NOT is_new AND earlier IS NULL), 0)::DECIMAL(18, 2)
           AS reactivated_usd,
       coalesce(sum(amount - earlier) FILTER (amount > earlier), 0)::DECIMAL(18, 2) AS expansion_usd,
       coalesce(sum(amount - earlier) FILTER (amount < earlier), 0)::DECIMAL(18, 2)
           AS contraction_usd,
       coalesce(-sum(earlier) FILTER (amount IS NULL), 0)::DECIMAL(18, 2) AS lapsed_usd,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue_usd
FROM months
FULL JOIN carried USING (customer_key, month_start)
WHERE month_start <= DATE '2026-08-01'
GROUP BY 1
