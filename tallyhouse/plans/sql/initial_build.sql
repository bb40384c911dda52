-- initial build
WITH all_verdicts AS (
  SELECT * FROM (
WITH bad AS (
  SELECT source_file, bad_line FROM store_feed WHERE bad_line IS NOT NULL
UNION ALL
  SELECT source_file, bad_line FROM product_feed WHERE bad_line IS NOT NULL
UNION ALL
  SELECT source_file, bad_line FROM customer_feed WHERE bad_line IS NOT NULL
UNION ALL
  SELECT source_file, bad_line FROM sales_feed WHERE bad_line IS NOT NULL
), long_rows AS (
  SELECT source_file, max(len(string_split(regexp_replace(bad_line, '"([^"]|"")*"', '', 'g'), ','))) AS max_fields
  FROM bad GROUP BY source_file
), f AS (
  SELECT ff.file_path, ff.file_name, ff.header_line,
         CASE WHEN regexp_full_match(ff.batch_folder, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(ff.batch_folder AS DATE) END AS batch_date,
         CASE ff.file_name
    WHEN 'store_information.csv' THEN ['city', 'country', 'latitude', 'longitude', 'opening_date', 'ownership_model', 'region', 'state', 'store_id', 'store_name', 'store_status']
    WHEN 'product_master.csv' THEN ['brand', 'category', 'last_price_revision', 'launch_date', 'mrp', 'product_code', 'product_name', 'product_sk', 'product_status', 'subcategory', 'tax_pct']
    WHEN 'customer_management_system.csv' THEN ['city', 'country', 'customer_id', 'customer_name', 'customer_sk', 'dob', 'email', 'gdpr_opt_out', 'gender', 'kyc_number', 'kyc_type', 'last_updated_ts', 'loyalty_tier', 'onboard_date', 'phone', 'state', 'status']
    WHEN 'sales_transaction.csv' THEN ['customer_id', 'discount_amount', 'gross_amount', 'net_amount', 'order_id', 'order_status', 'payment_mode', 'product_code', 'quantity', 'return_reason', 'sales_channel', 'sales_id', 'store_id', 'tax_amount', 'transaction_ts']
         END AS spec,
         string_split(regexp_replace(ff.header_line, '^\x{FEFF}', ''), ',') AS hdr,
         lr.max_fields
  FROM feed_files ff LEFT JOIN long_rows lr ON lr.source_file = ff.file_path
), c AS (
  SELECT *, batch_date IS NOT NULL AND spec IS NOT NULL AND header_line IS NOT NULL AS compared,
         list_sort(list_distinct(list_filter(spec, lambda x: NOT list_contains(hdr, x)))) AS miss,
         list_sort(list_distinct(list_filter(hdr, lambda x: NOT list_contains(spec, x)))) AS extra
  FROM f
), r AS (
  SELECT *, CASE WHEN batch_date IS NULL THEN 'non_date_folder'
                 WHEN spec IS NULL THEN 'unknown_file'
                 WHEN header_line IS NULL THEN 'empty_file'
                 WHEN len(miss) > 0 OR len(extra) > 0 THEN 'header_mismatch'
                 WHEN max_fields > len(hdr) THEN 'long_row' END AS reason
  FROM c
)
SELECT file_path, batch_date, file_name,
       CASE WHEN reason IN ('non_date_folder', 'unknown_file') THEN 'ignored' WHEN reason IS NOT NULL THEN 'junk' ELSE 'accepted' END AS verdict,
       reason,
       CASE WHEN compared THEN miss ELSE []::VARCHAR[] END AS missing_columns,
       CASE WHEN compared THEN extra ELSE []::VARCHAR[] END AS extra_columns
FROM r
  )
),
verdicts AS (
  SELECT file_path, batch_date, file_name,
         CASE WHEN batch_date = (SELECT min(batch_date) FROM all_verdicts WHERE verdict = 'accepted')
              OR verdict <> 'accepted' THEN verdict ELSE 'later' END AS verdict,
         reason, missing_columns, extra_columns
  FROM all_verdicts
),
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT * FROM fact
