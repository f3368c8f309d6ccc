SELECT try_cast(sales_rep_id[3:] AS BIGINT) AS sales_rep_key,
       nullif(sales_rep_id, '') AS sales_rep_id,
       nullif(sales_rep_name, '') AS sales_rep_name,
       nullif(region_id, '') AS region_id,
       nullif(sales_rep_email, '') AS sales_rep_email,
       CASE WHEN regexp_full_match(hire_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(hire_date AS DATE) END AS hire_date,
       nullif(status, '') AS status
FROM erp_sales_reps
