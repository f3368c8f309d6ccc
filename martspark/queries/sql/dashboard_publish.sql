-- uses: revenue_kpi_cards, actual_vs_budget, revenue_trend, revenue_by_region, revenue_by_category, revenue_by_segment, top_customers, top_products, customer_kpis, acquisition_trend, new_vs_existing_revenue, customer_retention, purchase_frequency, value_segment_mix, pareto_top20_share, at_risk_customers
WITH revenue_panels(panel, label, value, rank) AS (
    SELECT 'revenue_kpi_cards', NULL, total_revenue, 0 FROM revenue_kpi_cards
    UNION ALL SELECT 'actual_vs_budget', year_month, actual, 0 FROM actual_vs_budget
    UNION ALL SELECT 'revenue_trend', month, revenue, 0 FROM revenue_trend
    UNION ALL SELECT 'revenue_by_region', region_name, revenue, -revenue FROM revenue_by_region
    UNION ALL SELECT 'revenue_by_category', product_category, revenue, -revenue FROM revenue_by_category
    UNION ALL SELECT 'revenue_by_segment', customer_segment, revenue, -revenue FROM revenue_by_segment
    UNION ALL SELECT 'top_customers', customer_id, revenue, -revenue FROM top_customers
    UNION ALL SELECT 'top_products', product_id, revenue, -revenue FROM top_products
), customer_panels(panel, label, value, rank) AS (
    SELECT 'customer_kpis', NULL, total_customers, 0 FROM customer_kpis
    UNION ALL SELECT 'acquisition_trend', year_month, new_customers, 0 FROM acquisition_trend
    UNION ALL SELECT 'new_vs_existing_revenue', year_month || '|' || cohort, revenue, 0
              FROM new_vs_existing_revenue
    UNION ALL SELECT 'customer_retention', year_month, retention_pct::DECIMAL(18, 2), 0
              FROM customer_retention
    UNION ALL SELECT 'purchase_frequency', frequency_band, customers, min_orders
              FROM purchase_frequency
    UNION ALL SELECT 'value_segment_mix', customer_segment_value, lifetime_revenue, -lifetime_revenue
              FROM value_segment_mix
    UNION ALL SELECT 'pareto_top20_share', NULL, top20_revenue_share_pct::DECIMAL(18, 2), 0
              FROM pareto_top20_share
    UNION ALL SELECT 'at_risk_customers', NULL, revenue_at_risk, 0 FROM at_risk_customers
)
SELECT dashboard,
       panel,
       row_number() OVER (PARTITION BY panel ORDER BY rank NULLS LAST, label NULLS LAST)::INT
           AS position,
       label,
       value::DECIMAL(18, 2) AS value
FROM (SELECT 'revenue' AS dashboard, * FROM revenue_panels
      UNION ALL SELECT 'customer', * FROM customer_panels)
