-- value frequencies
SELECT * FROM (
SELECT 'store_feed' AS feed, 'region' AS column_name, nullif(region, '') AS value, count(*) AS rows FROM store_feed GROUP BY 3
UNION ALL
SELECT 'store_feed' AS feed, 'ownership_model' AS column_name, nullif(ownership_model, '') AS value, count(*) AS rows FROM store_feed GROUP BY 3
UNION ALL
SELECT 'store_feed' AS feed, 'store_status' AS column_name, nullif(store_status, '') AS value, count(*) AS rows FROM store_feed GROUP BY 3
UNION ALL
SELECT 'store_feed' AS feed, 'country' AS column_name, nullif(country, '') AS value, count(*) AS rows FROM store_feed GROUP BY 3
UNION ALL
SELECT 'product_feed' AS feed, 'category' AS column_name, nullif(category, '') AS value, count(*) AS rows FROM product_feed GROUP BY 3
UNION ALL
SELECT 'product_feed' AS feed, 'subcategory' AS column_name, nullif(subcategory, '') AS value, count(*) AS rows FROM product_feed GROUP BY 3
UNION ALL
SELECT 'product_feed' AS feed, 'brand' AS column_name, nullif(brand, '') AS value, count(*) AS rows FROM product_feed GROUP BY 3
UNION ALL
SELECT 'product_feed' AS feed, 'product_status' AS column_name, nullif(product_status, '') AS value, count(*) AS rows FROM product_feed GROUP BY 3
UNION ALL
SELECT 'customer_feed' AS feed, 'gender' AS column_name, nullif(gender, '') AS value, count(*) AS rows FROM customer_feed GROUP BY 3
UNION ALL
SELECT 'customer_feed' AS feed, 'kyc_type' AS column_name, nullif(kyc_type, '') AS value, count(*) AS rows FROM customer_feed GROUP BY 3
UNION ALL
SELECT 'customer_feed' AS feed, 'status' AS column_name, nullif(status, '') AS value, count(*) AS rows FROM customer_feed GROUP BY 3
UNION ALL
SELECT 'customer_feed' AS feed, 'loyalty_tier' AS column_name, nullif(loyalty_tier, '') AS value, count(*) AS rows FROM customer_feed GROUP BY 3
UNION ALL
SELECT 'customer_feed' AS feed, 'gdpr_opt_out' AS column_name, nullif(gdpr_opt_out, '') AS value, count(*) AS rows FROM customer_feed GROUP BY 3
UNION ALL
SELECT 'customer_feed' AS feed, 'country' AS column_name, nullif(country, '') AS value, count(*) AS rows FROM customer_feed GROUP BY 3
UNION ALL
SELECT 'sales_feed' AS feed, 'sales_channel' AS column_name, nullif(sales_channel, '') AS value, count(*) AS rows FROM sales_feed GROUP BY 3
UNION ALL
SELECT 'sales_feed' AS feed, 'payment_mode' AS column_name, nullif(payment_mode, '') AS value, count(*) AS rows FROM sales_feed GROUP BY 3
UNION ALL
SELECT 'sales_feed' AS feed, 'order_status' AS column_name, nullif(order_status, '') AS value, count(*) AS rows FROM sales_feed GROUP BY 3
UNION ALL
SELECT 'sales_feed' AS feed, 'return_reason' AS column_name, nullif(return_reason, '') AS value, count(*) AS rows FROM sales_feed GROUP BY 3
) ORDER BY feed, column_name, rows DESC, value NULLS LAST
