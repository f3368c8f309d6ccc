-- uses: labelled_sales
WITH months AS (
    SELECT year_month, month_start,
           sum(net_sales) AS revenue, sum(profit_amount) AS profit,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
    FROM labelled_sales
    WHERE year_month < '2026-08'
    GROUP BY ALL
)
SELECT m.year_month,
       round(m.revenue)::DECIMAL(18, 0) AS total_revenue,
       round((100 * (m.revenue - p.revenue) / nullif(p.revenue, 0))::DECIMAL(30, 10), 2)::DOUBLE
           AS revenue_growth_pct,
       m.orders AS total_orders,
       m.customers AS total_customers,
       round((m.revenue / nullif(m.orders, 0))::DECIMAL(30, 8), 2)::DECIMAL(18, 2)
           AS avg_order_value,
       round(m.profit)::DECIMAL(18, 0) AS profit
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
ORDER BY m.year_month DESC
LIMIT 1
