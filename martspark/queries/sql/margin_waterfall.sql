-- uses: labelled_sales
SELECT * EXCLUDE (costed_usd, returned_usd),
       round((100 * discount_usd / nullif(gross_usd, 0))::DECIMAL(30, 10), 2)::DOUBLE AS discount_pct,
       round((100 * profit_usd / nullif(costed_usd, 0))::DECIMAL(30, 10), 2)::DOUBLE AS margin_pct,
       round((100 * returned_usd / nullif(net_usd, 0))::DECIMAL(30, 10), 2)::DOUBLE AS returned_pct
FROM (SELECT year_month,
             product_category,
             sum(gross_amount_usd)::DECIMAL(18, 2) AS gross_usd,
             sum(discount_usd)::DECIMAL(18, 2) AS discount_usd,
             sum(tax_usd)::DECIMAL(18, 2) AS tax_usd,
             sum(net_sales)::DECIMAL(18, 2) AS net_usd,
             sum(cost_amount)::DECIMAL(18, 2) AS cost_usd,
             sum(profit_amount)::DECIMAL(18, 2) AS profit_usd,
             count(*) - count(profit_amount) AS uncosted_lines,
             sum(net_sales) FILTER (profit_amount IS NOT NULL) AS costed_usd,
             coalesce(sum(net_sales) FILTER (transaction_status = 'Returned'), 0) AS returned_usd
      FROM labelled_sales
      GROUP BY year_month, product_category)
