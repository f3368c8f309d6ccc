-- uses: typed_lines
SELECT count(*) AS total_rows,
       count(DISTINCT transaction_id) AS distinct_txns,
       total_rows - distinct_txns AS duplicate_txns,
       count(*) FILTER (customer_id IS NULL) AS null_customer,
       (SELECT count(*) FROM typed_lines WHERE quantity < 0) AS negative_qty,
       (SELECT count(*) FROM typed_lines WHERE transaction_date > DATE '2026-08-15') AS future_dates,
       count(*) FILTER (currency = 'XYZ') AS invalid_currency,
       count(*) FILTER (transaction_status = 'Shipped') AS invalid_status
FROM bronze_lines
