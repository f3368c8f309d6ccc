-- uses: product_changes
SELECT try_cast(product_id[2:] AS BIGINT) AS product_key,
       * EXCLUDE (effective_date, updated_date),
       effective_end_date IS NULL AS is_current
FROM (SELECT o.*,
             old_start AS effective_start_date,
             CASE WHEN action = 'split' THEN change_date END AS effective_end_date
      FROM first_products o JOIN product_changes USING (product_id)
      WHERE action IN ('keep', 'split')
      UNION ALL
      SELECT n.*, change_date, NULL
      FROM silver_products n JOIN product_changes USING (product_id)
      WHERE action != 'keep')
