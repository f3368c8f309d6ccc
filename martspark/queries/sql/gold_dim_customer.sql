-- uses: customer_changes
SELECT try_cast(customer_id[2:] AS BIGINT) AS customer_key,
       * EXCLUDE (created_date, updated_date),
       effective_end_date IS NULL AS is_current
FROM (SELECT o.*,
             old_start AS effective_start_date,
             CASE WHEN action = 'split' THEN change_date END AS effective_end_date
      FROM first_customers o JOIN customer_changes USING (customer_id)
      WHERE action IN ('keep', 'split')
      UNION ALL
      SELECT n.*, change_date, NULL
      FROM silver_customers n JOIN customer_changes USING (customer_id)
      WHERE action != 'keep')
