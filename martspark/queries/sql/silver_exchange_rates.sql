SELECT currency_code,
       nullif(currency_name, '') AS currency_name,
       CASE WHEN regexp_full_match(exchange_rate_to_usd, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(exchange_rate_to_usd) AS DECIMAL(18, 8)) END AS exchange_rate_to_usd,
       CASE WHEN regexp_full_match(effective_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(effective_date AS DATE) END AS effective_date
FROM erp_currencies
