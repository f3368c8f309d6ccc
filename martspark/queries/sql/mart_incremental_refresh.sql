-- uses: revenue_daily_at_first_load, mart_revenue_daily
SELECT coalesce(o.calendar_date, n.calendar_date) AS calendar_date,
       coalesce(o.region_id, n.region_id) AS region_id,
       coalesce(o.product_category, n.product_category) AS product_category,
       coalesce(o.transaction_status, n.transaction_status) AS transaction_status,
       CASE WHEN o.line_items IS NULL THEN 'insert'
            WHEN n.line_items IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.revenue_usd AS old_revenue_usd, n.revenue_usd AS new_revenue_usd,
       o.profit_usd AS old_profit_usd, n.profit_usd AS new_profit_usd,
       o.line_items AS old_line_items, n.line_items AS new_line_items
FROM revenue_daily_at_first_load o
FULL JOIN mart_revenue_daily n
    ON o.calendar_date IS NOT DISTINCT FROM n.calendar_date
    AND o.region_id IS NOT DISTINCT FROM n.region_id
    AND o.product_category IS NOT DISTINCT FROM n.product_category
    AND o.transaction_status IS NOT DISTINCT FROM n.transaction_status
WHERE o.revenue_usd IS DISTINCT FROM n.revenue_usd
   OR o.profit_usd IS DISTINCT FROM n.profit_usd
   OR o.units_sold IS DISTINCT FROM n.units_sold
   OR o.orders IS DISTINCT FROM n.orders
   OR o.line_items IS DISTINCT FROM n.line_items
