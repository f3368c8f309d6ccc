-- uses: judged_lines
SELECT currency,
       count(*) AS rejected_rows,
       count(*) FILTER (net_amount IS NULL) AS unreadable_rows,
       coalesce(sum(net_amount), 0)::DECIMAL(18, 2) AS rejected_net
FROM judged_lines
WHERE NOT is_valid
GROUP BY currency
