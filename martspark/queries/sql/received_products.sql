SELECT feed,
       nullif(product_id, '') AS product_id,
       nullif(product_name, '') AS product_name,
       nullif(product_category, '') AS product_category,
       nullif(product_subcategory, '') AS product_subcategory,
       nullif(brand, '') AS brand,
       nullif(unit_price, '') AS unit_price,
       nullif(cost, '') AS cost,
       nullif(product_status, '') AS product_status,
       nullif(effective_date, '') AS effective_date,
       nullif(updated_date, '') AS updated_date
FROM (SELECT 'master' AS feed, * FROM erp_products
      UNION ALL
      SELECT 'update' AS feed, * FROM erp_product_updates)
