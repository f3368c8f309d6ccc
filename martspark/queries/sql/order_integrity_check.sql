-- uses: silver_orders, received_customers
SELECT *
FROM (SELECT order_id, customer_id, currency, total_amount_usd,
             NOT EXISTS (SELECT 1 FROM received_customers c WHERE c.customer_id = o.customer_id)
                 AS unknown_customer,
             NOT EXISTS (SELECT 1 FROM erp_regions r WHERE r.region_id = o.region_id)
                 AS unknown_region,
             NOT EXISTS (SELECT 1 FROM erp_sales_reps s WHERE s.sales_rep_id = o.sales_rep_id)
                 AS unknown_sales_rep,
             NOT EXISTS (SELECT 1 FROM silver_exchange_rates
                         WHERE currency_code = currency AND exchange_rate_to_usd IS NOT NULL)
                 AS no_rate
      FROM silver_orders o)
WHERE unknown_customer OR unknown_region OR unknown_sales_rep OR no_rate
