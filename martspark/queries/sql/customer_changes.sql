-- uses: first_customers, silver_customers
SELECT *,
       CASE WHEN is_new THEN 'insert'
            WHEN changed_columns = '' OR change_date < old_start THEN 'keep'
            WHEN change_date = old_start THEN 'replace'
            ELSE 'split' END AS action
FROM (SELECT n.customer_id,
             n.updated_date,
             o.customer_id IS NULL AS is_new,
             o.created_date AS old_start,
             coalesce(n.updated_date, CASE WHEN is_new THEN n.created_date END, DATE '2026-08-15')
                 AS change_date,
             concat_ws(',',
                 if(n.city IS DISTINCT FROM o.city, 'city', NULL),
                 if(n.country IS DISTINCT FROM o.country, 'country', NULL),
                 if(n.customer_name IS DISTINCT FROM o.customer_name, 'customer_name', NULL),
                 if(n.customer_segment IS DISTINCT FROM o.customer_segment,
                    'customer_segment', NULL),
                 if(n.customer_status IS DISTINCT FROM o.customer_status,
                    'customer_status', NULL),
                 if(n.customer_type IS DISTINCT FROM o.customer_type, 'customer_type', NULL),
                 if(n.industry IS DISTINCT FROM o.industry, 'industry', NULL),
                 if(n.region IS DISTINCT FROM o.region, 'region', NULL),
                 if(n.sales_rep_id IS DISTINCT FROM o.sales_rep_id, 'sales_rep_id', NULL),
                 if(n.state IS DISTINCT FROM o.state, 'state', NULL)
             ) AS changed_columns
      FROM silver_customers n
      LEFT JOIN first_customers o ON o.customer_id = n.customer_id)
