SELECT *
FROM (VALUES ('customer', 'erp/customer'), ('product', 'erp/product'), ('region', 'erp/region'),
             ('sales_rep', 'erp/sales_rep'), ('currency', 'erp/currency'), ('order', 'orders'),
             ('transaction', 'transactions')) AS folders(dataset, folder)
