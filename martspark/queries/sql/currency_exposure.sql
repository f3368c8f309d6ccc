-- uses: silver_transactions
SELECT *,
       round((100 * net_usd / nullif(sum(net_usd) OVER (PARTITION BY year_month), 0))
           ::DECIMAL(30, 10), 2)::DOUBLE AS share_pct
FROM (SELECT strftime(transaction_date, '%Y-%m') AS year_month,
             currency,
             count(*) AS line_items,
             sum(net_amount)::DECIMAL(18, 2) AS net_local,
             sum(net_sales_usd)::DECIMAL(18, 2) AS net_usd,
             exchange_rate_to_usd IS NULL AS rate_missing
      FROM silver_transactions LEFT JOIN silver_exchange_rates ON currency_code = currency
      GROUP BY ALL)
