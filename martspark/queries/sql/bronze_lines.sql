-- uses: received_transactions
SELECT * EXCLUDE (dt),
       min(dt) AS dt,
       sha256(concat_ws('|',
           transaction_id, order_id, transaction_date, customer_id, product_id, quantity,
           unit_price, discount, tax, gross_amount, net_amount, currency, region_id, sales_rep_id,
           transaction_status, source_system)) AS _record_hash
FROM received_transactions
GROUP BY ALL
