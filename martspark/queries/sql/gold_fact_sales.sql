-- uses: asof_product_cost, gold_dim_customer, gold_dim_region, gold_dim_sales_rep
SELECT t.transaction_id AS sales_key,
       t.transaction_id,
       t.order_id,
       strftime(t.transaction_date, '%Y%m%d')::INT AS date_key,
       c.customer_key, p.product_key, r.region_key, s.sales_rep_key,
       t.quantity, t.gross_amount_usd, t.discount_usd, t.tax_usd,
       t.net_sales_usd AS net_sales,
       round(t.quantity::DECIMAL(19, 2) * u.unit_cost, 2)::DECIMAL(18, 2) AS cost_amount,
       round(t.net_sales_usd - t.quantity::DECIMAL(19, 2) * u.unit_cost, 2)::DECIMAL(18, 2)
           AS profit_amount,
       t.currency, t.fx_rate, t.transaction_status, t.transaction_date
FROM silver_transactions t
JOIN asof_product_cost u ON u.transaction_id = t.transaction_id
JOIN gold_dim_product p ON p.product_id = t.product_id AND p.is_current
JOIN gold_dim_region r ON r.region_id = t.region_id
JOIN gold_dim_sales_rep s ON s.sales_rep_id = t.sales_rep_id
JOIN gold_dim_customer c ON c.customer_id = t.customer_id
    AND t.transaction_date >= c.effective_start_date
    AND t.transaction_date < coalesce(c.effective_end_date, DATE '9999-12-31')
WHERE t.transaction_date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31'
