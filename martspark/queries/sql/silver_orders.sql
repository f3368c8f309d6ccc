-- uses: received_orders, silver_exchange_rates
WITH headers AS (
    SELECT * EXCLUDE (dt), min(dt) AS dt FROM received_orders GROUP BY ALL
), newest AS (
    SELECT *,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(total_amount) AS DECIMAL(18, 2)) END AS total
    FROM headers
    WHERE total >= 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY dt DESC,
            customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST,
            total_amount DESC NULLS LAST, currency DESC NULLS LAST, region_id DESC NULLS LAST,
            sales_rep_id DESC NULLS LAST, source_system DESC NULLS LAST) = 1
)
SELECT order_id,
       customer_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(order_date AS DATE) END AS order_date,
       upper(trim(order_status, ' ')) AS order_status,
       total AS total_amount,
       currency, region_id, sales_rep_id, source_system, dt,
       round(total::DECIMAL(20, 2) * coalesce(exchange_rate_to_usd, 1), 2)::DECIMAL(18, 2)
           AS total_amount_usd
FROM newest
LEFT JOIN silver_exchange_rates ON currency_code = currency
