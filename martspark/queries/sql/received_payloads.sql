SELECT dataset, list_transform(fields, lambda field: nullif(field, '')) AS payload
FROM (
    SELECT 'customer' AS dataset,
           [customer_id, customer_name, customer_type, customer_segment, country, state, city,
            region, industry, sales_rep_id, customer_status, created_date, updated_date] AS fields
    FROM erp_customers
    UNION ALL
    SELECT 'product' AS dataset,
           [product_id, product_name, product_category, product_subcategory, brand, unit_price,
            cost, product_status, effective_date, updated_date] AS fields
    FROM erp_products
    UNION ALL
    SELECT 'region' AS dataset,
           [region_id, region_name, country, state, territory] AS fields
    FROM erp_regions
    UNION ALL
    SELECT 'sales_rep' AS dataset,
           [sales_rep_id, sales_rep_name, region_id, sales_rep_email, hire_date, status] AS fields
    FROM erp_sales_reps
    UNION ALL
    SELECT 'currency' AS dataset,
           [currency_code, currency_name, exchange_rate_to_usd, effective_date] AS fields
    FROM erp_currencies
    UNION ALL
    SELECT 'order' AS dataset,
           [order_id::VARCHAR, customer_id, order_date, order_status, total_amount, currency,
            region_id, sales_rep_id, source_system] AS fields
    FROM erp_orders
    UNION ALL
    SELECT 'transaction' AS dataset,
           [transaction_id, order_id::VARCHAR, transaction_date, customer_id, product_id,
            quantity, unit_price, discount, tax, gross_amount, net_amount, currency, region_id,
            sales_rep_id, transaction_status, source_system] AS fields
    FROM erp_transactions
)
