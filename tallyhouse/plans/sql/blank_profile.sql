-- blank profile
SELECT 'store_feed' AS feed, 'store_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE store_id IS NULL OR store_id = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'store_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE store_name IS NULL OR store_name = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'region' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE region IS NULL OR region = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'ownership_model' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ownership_model IS NULL OR ownership_model = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'opening_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE opening_date IS NULL OR opening_date = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE city IS NULL OR city = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE state IS NULL OR state = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'country' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE country IS NULL OR country = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'latitude' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE latitude IS NULL OR latitude = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'longitude' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE longitude IS NULL OR longitude = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'store_feed' AS feed, 'store_status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE store_status IS NULL OR store_status = '') AS blank_rows FROM store_feed
UNION ALL
SELECT 'product_feed' AS feed, 'product_sk' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_sk IS NULL OR product_sk = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'product_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_code IS NULL OR product_code = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'product_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE category IS NULL OR category = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'subcategory' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE subcategory IS NULL OR subcategory = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'brand' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE brand IS NULL OR brand = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'launch_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE launch_date IS NULL OR launch_date = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'mrp' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE mrp IS NULL OR mrp = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'tax_pct' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE tax_pct IS NULL OR tax_pct = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'product_status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_status IS NULL OR product_status = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'last_price_revision' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE last_price_revision IS NULL OR last_price_revision = '') AS blank_rows FROM product_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'customer_sk' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE customer_sk IS NULL OR customer_sk = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'customer_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'customer_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE customer_name IS NULL OR customer_name = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'dob' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE dob IS NULL OR dob = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'gender' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE gender IS NULL OR gender = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'kyc_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE kyc_type IS NULL OR kyc_type = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'kyc_number' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE kyc_number IS NULL OR kyc_number = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'onboard_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE onboard_date IS NULL OR onboard_date = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE status IS NULL OR status = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'loyalty_tier' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE loyalty_tier IS NULL OR loyalty_tier = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE city IS NULL OR city = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE state IS NULL OR state = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'country' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE country IS NULL OR country = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'email' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE email IS NULL OR email = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'phone' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE phone IS NULL OR phone = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'last_updated_ts' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE last_updated_ts IS NULL OR last_updated_ts = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'gdpr_opt_out' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE gdpr_opt_out IS NULL OR gdpr_opt_out = '') AS blank_rows FROM customer_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'sales_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sales_id IS NULL OR sales_id = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'order_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'transaction_ts' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_ts IS NULL OR transaction_ts = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'sales_channel' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sales_channel IS NULL OR sales_channel = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'customer_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'product_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_code IS NULL OR product_code = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'store_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE store_id IS NULL OR store_id = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'quantity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE quantity IS NULL OR quantity = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'gross_amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE gross_amount IS NULL OR gross_amount = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'discount_amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE discount_amount IS NULL OR discount_amount = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'tax_amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE tax_amount IS NULL OR tax_amount = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'net_amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE net_amount IS NULL OR net_amount = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'payment_mode' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE payment_mode IS NULL OR payment_mode = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'order_status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE order_status IS NULL OR order_status = '') AS blank_rows FROM sales_feed
UNION ALL
SELECT 'sales_feed' AS feed, 'return_reason' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE return_reason IS NULL OR return_reason = '') AS blank_rows FROM sales_feed
