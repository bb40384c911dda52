-- duplicate keys
SELECT 'store_feed.store_id' AS key_column, batch_date, nullif(store_id, '') AS key_value, count(*) AS occurrences
FROM store_feed GROUP BY batch_date, nullif(store_id, '') HAVING count(*) > 1
UNION ALL
SELECT 'product_feed.product_code' AS key_column, batch_date, nullif(product_code, '') AS key_value, count(*) AS occurrences
FROM product_feed GROUP BY batch_date, nullif(product_code, '') HAVING count(*) > 1
UNION ALL
SELECT 'customer_feed.customer_id' AS key_column, batch_date, nullif(customer_id, '') AS key_value, count(*) AS occurrences
FROM customer_feed GROUP BY batch_date, nullif(customer_id, '') HAVING count(*) > 1
UNION ALL
SELECT 'customer_feed.customer_sk' AS key_column, batch_date, nullif(customer_sk, '') AS key_value, count(*) AS occurrences
FROM customer_feed GROUP BY batch_date, nullif(customer_sk, '') HAVING count(*) > 1
UNION ALL
SELECT 'sales_feed.sales_id' AS key_column, batch_date, nullif(sales_id, '') AS key_value, count(*) AS occurrences
FROM sales_feed GROUP BY batch_date, nullif(sales_id, '') HAVING count(*) > 1
