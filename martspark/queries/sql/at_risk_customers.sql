-- uses: labelled_sales
SELECT count(*) AS at_risk_customers, round(sum(revenue))::DECIMAL(18, 0) AS revenue_at_risk
FROM (SELECT sum(net_sales) AS revenue
      FROM labelled_sales
      GROUP BY customer_id
      HAVING max(transaction_date) <= DATE '2026-02-16')
