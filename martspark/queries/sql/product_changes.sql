-- uses: first_products, silver_products
SELECT *,
       CASE WHEN is_new THEN 'insert'
            WHEN changed_columns = '' OR change_date < old_start THEN 'keep'
            WHEN change_date = old_start THEN 'replace'
            ELSE 'split' END AS action
FROM (SELECT n.product_id,
             n.updated_date,
             o.product_id IS NULL AS is_new,
             o.effective_date AS old_start,
             coalesce(n.updated_date, CASE WHEN is_new THEN n.effective_date END, DATE '2026-08-15')
                 AS change_date,
             concat_ws(',',
                 if(n.brand IS DISTINCT FROM o.brand, 'brand', NULL),
                 if(n.cost IS DISTINCT FROM o.cost, 'cost', NULL),
                 if(n.product_category IS DISTINCT FROM o.product_category,
                    'product_category', NULL),
                 if(n.product_name IS DISTINCT FROM o.product_name, 'product_name', NULL),
                 if(n.product_status IS DISTINCT FROM o.product_status, 'product_status', NULL),
                 if(n.product_subcategory IS DISTINCT FROM o.product_subcategory,
                    'product_subcategory', NULL),
                 if(n.unit_price IS DISTINCT FROM o.unit_price, 'unit_price', NULL)
             ) AS changed_columns
      FROM silver_products n
      LEFT JOIN first_products o ON o.product_id = n.product_id)
