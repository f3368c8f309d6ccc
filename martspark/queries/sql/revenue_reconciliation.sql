-- uses: line_outcomes
SELECT coalesce(sum(net_sales_usd), 0)::DECIMAL(18, 2) AS source_net_usd,
       coalesce(sum(net_sales_usd) FILTER (outcome = 'kept'), 0)::DECIMAL(18, 2)
           AS accepted_net_usd,
       coalesce(sum(net_sales_usd) FILTER (outcome = 'rejected'), 0)::DECIMAL(18, 2)
           AS rejected_net_usd,
       coalesce(sum(net_sales_usd) FILTER (outcome = 'duplicate'), 0)::DECIMAL(18, 2)
           AS duplicate_net_usd,
       abs(source_net_usd - accepted_net_usd - rejected_net_usd - duplicate_net_usd)::DECIMAL(18, 2)
           AS difference,
       if(difference <= 0.01, 'RECONCILED', 'MISMATCH') AS status
FROM line_outcomes
