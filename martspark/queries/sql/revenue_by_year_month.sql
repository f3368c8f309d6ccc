-- uses: labelled_sales
SELECT year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month,
       sum(net_sales)::DECIMAL(18, 2) AS revenue_usd,
       sum(profit_amount)::DECIMAL(18, 2) AS profit_usd,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM labelled_sales
GROUP BY ALL
