-- uses: received_products
SELECT product_id,
       trim(product_name, ' ') AS product_name,
       trim(product_category, ' ') AS product_category,
       trim(product_subcategory, ' ') AS product_subcategory,
       trim(brand, ' ') AS brand,
       CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(unit_price) AS DECIMAL(18, 2)) END AS unit_price,
       CASE WHEN regexp_full_match(cost, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(cost) AS DECIMAL(18, 2)) END AS cost,
       upper(trim(product_status, ' ')) AS product_status,
       CASE WHEN regexp_full_match(effective_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(effective_date AS DATE) END AS effective_date,
       CASE WHEN regexp_full_match(updated_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(updated_date AS DATE) END AS updated_date,
       feed,
       preference
FROM (SELECT *,
             row_number() OVER (
                 PARTITION BY product_id
                 ORDER BY feed DESC,
                     product_name DESC NULLS LAST, product_category DESC NULLS LAST,
                     product_subcategory DESC NULLS LAST, brand DESC NULLS LAST,
                     unit_price DESC NULLS LAST, cost DESC NULLS LAST,
                     product_status DESC NULLS LAST, effective_date DESC NULLS LAST,
                     updated_date DESC NULLS LAST) AS preference
      FROM received_products)
