-- uses: customer_changes, product_changes
SELECT dimension,
       natural_id,
       CASE WHEN is_new THEN 'new' WHEN changed_columns = '' THEN 'unchanged' ELSE 'changed' END
           AS change_type,
       if(is_new, '', changed_columns) AS changed_columns,
       updated_date
FROM (SELECT 'customer' AS dimension, customer_id AS natural_id, * FROM customer_changes
      UNION ALL
      SELECT 'product', product_id, * FROM product_changes)
