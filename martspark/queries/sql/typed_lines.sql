-- uses: bronze_lines
SELECT transaction_id,
       order_id,
       CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(transaction_date AS DATE) END AS transaction_date,
       customer_id,
       product_id,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(quantity) AS DECIMAL(18, 2)) END AS quantity,
       CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(unit_price) AS DECIMAL(18, 2)) END AS unit_price,
       CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(discount) AS DECIMAL(18, 2)) END AS discount,
       CASE WHEN regexp_full_match(tax, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(tax) AS DECIMAL(18, 2)) END AS tax,
       CASE WHEN regexp_full_match(gross_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(gross_amount) AS DECIMAL(18, 2)) END AS gross_amount,
       CASE WHEN regexp_full_match(net_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(net_amount) AS DECIMAL(18, 2)) END AS net_amount,
       upper(regexp_replace(trim(currency, ' '), '[ \t\n\v\f\r]+', ' ', 'g')) AS currency,
       region_id,
       sales_rep_id,
       regexp_replace(
           upper(regexp_replace(trim(transaction_status, ' '), '[ \t\n\v\f\r]+', ' ', 'g')),
           '^SHIPPED$', 'COMPLETED') AS transaction_status,
       source_system,
       dt,
       _record_hash,
       preference
FROM (SELECT *,
             row_number() OVER (
                 PARTITION BY transaction_id
                 ORDER BY dt,
                     order_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                     customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                     quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                     discount DESC NULLS LAST, tax DESC NULLS LAST, gross_amount DESC NULLS LAST,
                     net_amount DESC NULLS LAST, currency DESC NULLS LAST,
                     region_id DESC NULLS LAST, sales_rep_id DESC NULLS LAST,
                     transaction_status DESC NULLS LAST, source_system DESC NULLS LAST) AS preference
      FROM bronze_lines)
