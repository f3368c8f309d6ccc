-- uses: valued_lines, received_customers, received_products
SELECT *, error_reason = '' AS is_valid
FROM (SELECT *,
             concat_ws(',',
                 CASE WHEN transaction_id IS NULL THEN 'DQ_001' END,
                 CASE WHEN customer_id IS NULL THEN 'DQ_002' END,
                 CASE WHEN product_id IS NULL THEN 'DQ_003' END,
                 CASE WHEN transaction_date IS NULL THEN 'DQ_004' END,
                 CASE WHEN net_amount IS NULL THEN 'DQ_005' END,
                 CASE WHEN quantity < 0 THEN 'DQ_006' END,
                 CASE WHEN net_amount < 0 THEN 'DQ_007' END,
                 CASE WHEN transaction_date > DATE '2026-08-15' THEN 'DQ_008' END,
                 CASE WHEN coalesce(currency, '') NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'INR', 'MXN')
                      THEN 'DQ_009' END,
                 CASE WHEN coalesce(transaction_status, '') NOT IN ('COMPLETED', 'RETURNED')
                      THEN 'DQ_010' END,
                 CASE WHEN NOT EXISTS (SELECT 1 FROM received_products p
                                       WHERE p.product_id = t.product_id)
                      THEN 'DQ_011' END,
                 CASE WHEN NOT EXISTS (SELECT 1 FROM received_customers c
                                       WHERE c.customer_id = t.customer_id)
                      THEN 'DQ_012' END) AS error_reason
      FROM valued_lines t)
