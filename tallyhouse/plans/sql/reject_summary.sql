-- reject summary
-- include file_verdicts
store_landed AS (
  SELECT nullif(store_id, '') AS store_id, nullif(store_name, '') AS store_name, nullif(region, '') AS region, nullif(ownership_model, '') AS ownership_model, nullif(opening_date, '') AS opening_date, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude, nullif(store_status, '') AS store_status, batch_date, source_file, line_no FROM store_feed
  WHERE source_file IN (SELECT file_path FROM verdicts WHERE verdict = 'accepted')
), store_classified AS (
  SELECT *, CASE WHEN (opening_date IS NOT NULL AND NOT regexp_full_match(opening_date, '\d{4}-\d{2}-\d{2}')) OR (latitude IS NOT NULL AND NOT regexp_full_match(latitude, '-?\d+(\.\d+)?')) OR (longitude IS NOT NULL AND NOT regexp_full_match(longitude, '-?\d+(\.\d+)?'))
         THEN 'invalid_date_or_coordinates'
       WHEN store_id IS NULL OR opening_date IS NULL OR latitude IS NULL OR longitude IS NULL
         THEN 'missing_required_field'
       WHEN TRY_CAST(opening_date AS DATE) IS NULL OR TRY_CAST(latitude AS DECIMAL(9,6)) IS NULL
            OR TRY_CAST(longitude AS DECIMAL(9,6)) IS NULL THEN 'uncastable_value' END AS reason FROM store_landed
), store_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, store_id
                               ORDER BY store_id NULLS FIRST, store_name NULLS FIRST, region NULLS FIRST, ownership_model NULLS FIRST, opening_date NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, store_status NULLS FIRST, source_file, line_no) AS rn
  FROM store_classified WHERE reason IS NULL
), store_latest AS (
  SELECT * FROM store_ranked WHERE rn = 1
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY batch_date DESC) = 1
),
product_landed AS (
  SELECT nullif(product_sk, '') AS product_sk, nullif(product_code, '') AS product_code, nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, nullif(brand, '') AS brand, nullif(launch_date, '') AS launch_date, nullif(mrp, '') AS mrp, nullif(tax_pct, '') AS tax_pct, nullif(product_status, '') AS product_status, nullif(last_price_revision, '') AS last_price_revision, batch_date, source_file, line_no FROM product_feed
  WHERE source_file IN (SELECT file_path FROM verdicts WHERE verdict = 'accepted')
), product_classified AS (
  SELECT *, CASE WHEN (product_sk IS NOT NULL AND NOT regexp_full_match(product_sk, '\d+')) OR (launch_date IS NOT NULL AND NOT regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}')) OR (last_price_revision IS NOT NULL AND NOT regexp_full_match(last_price_revision, '\d{4}-\d{2}-\d{2}'))
            OR (mrp IS NOT NULL AND NOT regexp_full_match(mrp, '\d+(\.\d+)?')) OR (tax_pct IS NOT NULL AND NOT regexp_full_match(tax_pct, '\d+(\.\d+)?')) THEN 'invalid_numeric_or_date'
       WHEN product_code IS NULL OR product_sk IS NULL OR launch_date IS NULL OR last_price_revision IS NULL
            OR mrp IS NULL OR tax_pct IS NULL THEN 'missing_required_field'
       WHEN TRY_CAST(launch_date AS DATE) IS NULL OR TRY_CAST(last_price_revision AS DATE) IS NULL
            OR TRY_CAST(product_sk AS INTEGER) IS NULL OR TRY_CAST(mrp AS DECIMAL(10,2)) IS NULL
            OR TRY_CAST(tax_pct AS DECIMAL(5,2)) IS NULL THEN 'uncastable_value' END AS reason FROM product_landed
), product_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, product_code
                               ORDER BY TRY_CAST(product_sk AS INTEGER), product_sk NULLS FIRST, product_code NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, brand NULLS FIRST, launch_date NULLS FIRST, mrp NULLS FIRST, tax_pct NULLS FIRST, product_status NULLS FIRST, last_price_revision NULLS FIRST, source_file, line_no) AS rn
  FROM product_classified WHERE reason IS NULL
), product_latest AS (
  SELECT * FROM product_ranked WHERE rn = 1
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY batch_date DESC) = 1
),
customer_landed AS (
  SELECT nullif(customer_sk, '') AS customer_sk, nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name, nullif(dob, '') AS dob, nullif(gender, '') AS gender, nullif(kyc_type, '') AS kyc_type, nullif(kyc_number, '') AS kyc_number, nullif(onboard_date, '') AS onboard_date, nullif(status, '') AS status, nullif(loyalty_tier, '') AS loyalty_tier, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(last_updated_ts, '') AS last_updated_ts, nullif(gdpr_opt_out, '') AS gdpr_opt_out, batch_date, source_file, line_no FROM customer_feed
  WHERE source_file IN (SELECT file_path FROM verdicts WHERE verdict = 'accepted')
), customer_classified AS (
  SELECT *, CASE WHEN (customer_sk IS NOT NULL AND NOT regexp_full_match(customer_sk, '\d+')) OR (dob IS NOT NULL AND NOT regexp_full_match(dob, '\d{2}-\d{2}-\d{4}')) OR (onboard_date IS NOT NULL AND NOT regexp_full_match(onboard_date, '\d{2}-\d{2}-\d{4}'))
         THEN 'invalid_date_or_sk'
       WHEN customer_id IS NULL OR customer_sk IS NULL OR dob IS NULL OR onboard_date IS NULL
         THEN 'missing_required_field'
       WHEN try_strptime(dob, '%d-%m-%Y') IS NULL OR try_strptime(onboard_date, '%d-%m-%Y') IS NULL
            OR TRY_CAST(customer_sk AS INTEGER) IS NULL THEN 'uncastable_value' END AS reason FROM customer_landed
), customer_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, customer_id
                               ORDER BY TRY_CAST(customer_sk AS INTEGER), customer_sk NULLS FIRST, customer_id NULLS FIRST, customer_name NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST, kyc_type NULLS FIRST, kyc_number NULLS FIRST, onboard_date NULLS FIRST, status NULLS FIRST, loyalty_tier NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, last_updated_ts NULLS FIRST, gdpr_opt_out NULLS FIRST, source_file, line_no) AS rn
  FROM customer_classified WHERE reason IS NULL
), customer_latest AS (
  SELECT * FROM customer_ranked WHERE rn = 1
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC) = 1
),
sales_landed AS (
  SELECT nullif(sales_id, '') AS sales_id, nullif(order_id, '') AS order_id, nullif(transaction_ts, '') AS transaction_ts, nullif(sales_channel, '') AS sales_channel, nullif(customer_id, '') AS customer_id, nullif(product_code, '') AS product_code, nullif(store_id, '') AS store_id, nullif(quantity, '') AS quantity, nullif(gross_amount, '') AS gross_amount, nullif(discount_amount, '') AS discount_amount, nullif(tax_amount, '') AS tax_amount, nullif(net_amount, '') AS net_amount, nullif(payment_mode, '') AS payment_mode, nullif(order_status, '') AS order_status, nullif(return_reason, '') AS return_reason, batch_date, source_file, line_no FROM sales_feed
  WHERE source_file IN (SELECT file_path FROM verdicts WHERE verdict = 'accepted')
), sales_classified AS (
  SELECT *, CASE WHEN (sales_id IS NOT NULL AND NOT regexp_full_match(sales_id, '\d+')) OR (quantity IS NOT NULL AND NOT regexp_full_match(quantity, '\d+')) OR (gross_amount IS NOT NULL AND NOT regexp_full_match(gross_amount, '\d+(\.\d+)?'))
            OR (discount_amount IS NOT NULL AND NOT regexp_full_match(discount_amount, '\d+(\.\d+)?')) OR (tax_amount IS NOT NULL AND NOT regexp_full_match(tax_amount, '\d+(\.\d+)?')) OR (net_amount IS NOT NULL AND NOT regexp_full_match(net_amount, '\d+(\.\d+)?'))
            OR (transaction_ts IS NOT NULL AND NOT regexp_matches(transaction_ts, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}'))
         THEN 'invalid_numeric_or_date_field'
       WHEN sales_id IS NULL OR quantity IS NULL OR gross_amount IS NULL OR discount_amount IS NULL
            OR tax_amount IS NULL OR net_amount IS NULL OR transaction_ts IS NULL THEN 'missing_required_field'
       WHEN TRY_CAST(sales_id AS BIGINT) IS NULL OR TRY_CAST(quantity AS INTEGER) IS NULL
            OR TRY_CAST(gross_amount AS DECIMAL(12,2)) IS NULL OR TRY_CAST(discount_amount AS DECIMAL(12,2)) IS NULL
            OR TRY_CAST(tax_amount AS DECIMAL(12,2)) IS NULL OR TRY_CAST(net_amount AS DECIMAL(12,2)) IS NULL
            OR NOT regexp_full_match(transaction_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            OR TRY_CAST(replace(transaction_ts, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'uncastable_value' END AS reason FROM sales_landed
), sales_valid AS (
  SELECT *, TRY_CAST(sales_id AS BIGINT) AS sid,
         min(batch_date) OVER (PARTITION BY TRY_CAST(sales_id AS BIGINT)) AS first_batch
  FROM sales_classified WHERE reason IS NULL
), sales_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sid, batch_date ORDER BY sales_id NULLS FIRST, order_id NULLS FIRST, transaction_ts NULLS FIRST, sales_channel NULLS FIRST, customer_id NULLS FIRST, product_code NULLS FIRST, store_id NULLS FIRST, quantity NULLS FIRST, gross_amount NULLS FIRST, discount_amount NULLS FIRST, tax_amount NULLS FIRST, net_amount NULLS FIRST, payment_mode NULLS FIRST, order_status NULLS FIRST, return_reason NULLS FIRST, source_file, line_no) AS rn
  FROM sales_valid
)
SELECT batch_date, feed, reject_reason, count(*) AS rows FROM (
  SELECT batch_date, 'store' AS feed, reason AS reject_reason FROM store_classified WHERE reason IS NOT NULL
  UNION ALL SELECT batch_date, 'store', 'duplicate_key_in_batch' FROM store_ranked WHERE rn > 1
  UNION ALL SELECT batch_date, 'product', reason FROM product_classified WHERE reason IS NOT NULL
  UNION ALL SELECT batch_date, 'product', 'duplicate_key_in_batch' FROM product_ranked WHERE rn > 1
  UNION ALL SELECT batch_date, 'customer', reason FROM customer_classified WHERE reason IS NOT NULL
  UNION ALL SELECT batch_date, 'customer', 'duplicate_customer_id_in_batch' FROM customer_ranked WHERE rn > 1
  UNION ALL SELECT batch_date, 'sales', reason FROM sales_classified WHERE reason IS NOT NULL
  UNION ALL SELECT batch_date, 'sales', 'duplicate_key_in_batch' FROM sales_ranked WHERE batch_date = first_batch AND rn > 1)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
