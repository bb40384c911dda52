-- dq flag distribution
-- include file_verdicts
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
),
staged AS (
SELECT sid AS sales_id, order_id, CAST(replace(transaction_ts, 'T', ' ') AS TIMESTAMP) AS transaction_ts,
       sales_channel, customer_id, product_code, store_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(gross_amount AS DECIMAL(12,2)) AS gross_amount, CAST(discount_amount AS DECIMAL(12,2)) AS discount_amount,
       CAST(tax_amount AS DECIMAL(12,2)) AS tax_amount, CAST(net_amount AS DECIMAL(12,2)) AS net_amount,
       payment_mode, order_status, return_reason,
       CASE WHEN (order_status = 'DELIVERED' AND return_reason IS NOT NULL)
              OR (order_status IN ('RETURNED', 'CANCELLED') AND return_reason IS NULL) THEN 'INCONSISTENT'
            ELSE 'OK' END AS return_reason_dq_flag,
       batch_date
FROM sales_ranked WHERE batch_date = first_batch AND rn = 1
)
SELECT return_reason_dq_flag, count(*) AS rows FROM staged GROUP BY 1 ORDER BY 1
