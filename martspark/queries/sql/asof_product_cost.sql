-- uses: silver_transactions, gold_dim_product
WITH earliest AS (
    SELECT *
    FROM gold_dim_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_start_date NULLS FIRST) = 1
)
SELECT t.transaction_id,
       t.product_id,
       t.transaction_date,
       coalesce(p.cost, e.cost) AS unit_cost,
       CASE WHEN p.cost IS NOT NULL THEN 'as_of'
            WHEN e.cost IS NOT NULL THEN 'earliest'
            ELSE 'none' END AS cost_source,
       CASE cost_source WHEN 'as_of' THEN p.effective_start_date
                        WHEN 'earliest' THEN e.effective_start_date END AS version_start
FROM silver_transactions t
LEFT JOIN earliest e ON e.product_id = t.product_id
LEFT JOIN gold_dim_product p ON p.product_id = t.product_id
    AND t.transaction_date >= p.effective_start_date
    AND t.transaction_date < coalesce(p.effective_end_date, DATE '9999-12-31')
