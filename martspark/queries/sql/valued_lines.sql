-- uses: typed_lines, silver_exchange_rates
SELECT t.*,
       coalesce(exchange_rate_to_usd, 1)::DECIMAL(18, 8) AS fx_rate,
       round(net_amount::DECIMAL(20, 2) * fx_rate, 2)::DECIMAL(18, 2) AS net_sales_usd,
       round(gross_amount::DECIMAL(20, 2) * fx_rate, 2)::DECIMAL(18, 2) AS gross_amount_usd,
       round(discount::DECIMAL(20, 2) * fx_rate, 2)::DECIMAL(18, 2) AS discount_usd,
       round(tax::DECIMAL(20, 2) * fx_rate, 2)::DECIMAL(18, 2) AS tax_usd
FROM typed_lines t
LEFT JOIN silver_exchange_rates ON currency_code = currency
