-- uses: labelled_sales
WITH movers AS (
    SELECT n.customer_id, n.effective_start_date AS moved_on
    FROM gold_dim_customer n
    JOIN gold_dim_customer o ON o.customer_id = n.customer_id
    WHERE n.is_current AND NOT o.is_current AND n.region IS DISTINCT FROM o.region
)
SELECT customer_id, customer_name, moved_on, year_month, region_name,
       if(transaction_date < moved_on, 'BEFORE move', 'AFTER move') AS period,
       sum(net_sales)::DECIMAL(18, 2) AS revenue
FROM labelled_sales JOIN movers USING (customer_id)
GROUP BY ALL
