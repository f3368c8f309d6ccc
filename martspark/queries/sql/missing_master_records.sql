-- uses: judged_lines
SELECT master,
       missing_id,
       min(dt) AS first_delivered,
       max(dt) AS last_delivered,
       count(*) AS rejected_lines,
       count(*) FILTER (only_fault) AS releasable_lines,
       coalesce(sum(net_sales_usd) FILTER (only_fault), 0)::DECIMAL(18, 2) AS releasable_usd
FROM (SELECT 'customer' AS master, customer_id AS missing_id, dt, net_sales_usd,
             error_reason = 'DQ_012' AS only_fault
      FROM judged_lines
      WHERE contains(error_reason, 'DQ_012')
      UNION ALL
      SELECT 'product', product_id, dt, net_sales_usd, error_reason = 'DQ_011'
      FROM judged_lines
      WHERE contains(error_reason, 'DQ_011'))
WHERE missing_id IS NOT NULL
GROUP BY master, missing_id
