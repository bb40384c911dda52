-- feed row counts
SELECT 'store_information' AS tbl, count(*) AS row_count FROM store_feed
UNION ALL
SELECT 'product_master' AS tbl, count(*) AS row_count FROM product_feed
UNION ALL
SELECT 'customer_management_system' AS tbl, count(*) AS row_count FROM customer_feed
UNION ALL
SELECT 'sales_transaction' AS tbl, count(*) AS row_count FROM sales_feed
