-- uses: received_customers
SELECT DISTINCT *,
       sha256(concat_ws('|',
           customer_id, customer_name, customer_type, customer_segment, country, state, city,
           region, industry, sales_rep_id, customer_status, created_date, updated_date)) AS _record_hash,
       'ERP' AS _source_system
FROM received_customers
