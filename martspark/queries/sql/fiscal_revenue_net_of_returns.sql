-- uses: labelled_sales
SELECT *,
       (completed_usd - returned_usd)::DECIMAL(18, 2) AS net_usd,
       sum(completed_usd - returned_usd)
           OVER (PARTITION BY fiscal_year, territory ORDER BY fiscal_quarter)::DECIMAL(18, 2)
           AS year_to_date_usd
FROM (SELECT (year(transaction_date) - if(month(transaction_date) < 4, 1, 0))::INT AS fiscal_year,
             [4, 1, 2, 3][quarter(transaction_date)] AS fiscal_quarter,
             territory,
             coalesce(sum(net_sales) FILTER (transaction_status = 'Completed'), 0)::DECIMAL(18, 2)
                 AS completed_usd,
             coalesce(sum(net_sales) FILTER (transaction_status = 'Returned'), 0)::DECIMAL(18, 2)
                 AS returned_usd
      FROM labelled_sales
      GROUP BY ALL)
