-- uses: first_products
WITH price_list AS (
    SELECT *
    FROM product_records
    WHERE feed = 'update'
    QUALIFY row_number() OVER (PARTITION BY product_id
                               ORDER BY updated_date DESC NULLS LAST, preference) = 1
)
SELECT coalesce(t.product_id, s.product_id) AS product_id,
       t.product_name,
       t.product_category,
       t.product_subcategory,
       t.brand,
       if(s.product_id IS NULL, t.unit_price, s.unit_price) AS unit_price,
       if(s.product_id IS NULL, t.cost, s.cost) AS cost,
       t.product_status,
       t.effective_date,
       if(s.product_id IS NULL, t.updated_date, s.updated_date) AS updated_date
FROM first_products t
FULL JOIN price_list s ON s.product_id = t.product_id
