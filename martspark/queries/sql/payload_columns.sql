SELECT * FROM (VALUES
    ('customer',
     ['customer_id', 'customer_name', 'customer_type', 'customer_segment', 'country', 'state',
      'city', 'region', 'industry', 'sales_rep_id', 'customer_status', 'created_date',
      'updated_date']),
    ('product',
     ['product_id', 'product_name', 'product_category', 'product_subcategory', 'brand',
      'unit_price', 'cost', 'product_status', 'effective_date', 'updated_date']),
    ('region',
     ['region_id', 'region_name', 'country', 'state', 'territory']),
    ('sales_rep',
     ['sales_rep_id', 'sales_rep_name', 'region_id', 'sales_rep_email', 'hire_date', 'status']),
    ('currency',
     ['currency_code', 'currency_name', 'exchange_rate_to_usd', 'effective_date']),
    ('order',
     ['order_id', 'customer_id', 'order_date', 'order_status', 'total_amount', 'currency',
      'region_id', 'sales_rep_id', 'source_system']),
    ('transaction',
     ['transaction_id', 'order_id', 'transaction_date', 'customer_id', 'product_id', 'quantity',
      'unit_price', 'discount', 'tax', 'gross_amount', 'net_amount', 'currency', 'region_id',
      'sales_rep_id', 'transaction_status', 'source_system'])
) AS layouts(dataset, column_names)
