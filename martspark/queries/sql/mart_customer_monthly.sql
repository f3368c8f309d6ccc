-- uses: labelled_sales
SELECT customer_key, customer_id, year_month, customer_segment, customer_type, country,
       region_key, region_id, region_name,
       sum(net_sales)::DECIMAL(18, 2) AS revenue_usd,
       sum(profit_amount)::DECIMAL(18, 2) AS profit_usd,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::DECIMAL(18, 2) AS units_sold,
       count(*) AS line_items,
       first_purchase_date,
       cohort_month = year_month AS is_new_customer
FROM labelled_sales
GROUP BY ALL
