-- date format census
SELECT 'store_feed.opening_date' AS column_name,
  CASE WHEN regexp_full_match(nullif(opening_date, ''), '\d{4}-\d{2}-\d{2}') THEN 'YYYY-MM-DD'
       WHEN regexp_full_match(nullif(opening_date, ''), '\d{2}-\d{2}-\d{4}') THEN 'DD-MM-YYYY'
       WHEN regexp_full_match(nullif(opening_date, ''), '\d{2}/\d{2}/\d{4}') THEN 'DD/MM/YYYY'
       WHEN nullif(opening_date, '') IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS date_pattern,
  count(*) AS rows
FROM store_feed GROUP BY 1, 2
UNION ALL
SELECT 'product_feed.launch_date' AS column_name,
  CASE WHEN regexp_full_match(nullif(launch_date, ''), '\d{4}-\d{2}-\d{2}') THEN 'YYYY-MM-DD'
       WHEN regexp_full_match(nullif(launch_date, ''), '\d{2}-\d{2}-\d{4}') THEN 'DD-MM-YYYY'
       WHEN regexp_full_match(nullif(launch_date, ''), '\d{2}/\d{2}/\d{4}') THEN 'DD/MM/YYYY'
       WHEN nullif(launch_date, '') IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS date_pattern,
  count(*) AS rows
FROM product_feed GROUP BY 1, 2
UNION ALL
SELECT 'product_feed.last_price_revision' AS column_name,
  CASE WHEN regexp_full_match(nullif(last_price_revision, ''), '\d{4}-\d{2}-\d{2}') THEN 'YYYY-MM-DD'
       WHEN regexp_full_match(nullif(last_price_revision, ''), '\d{2}-\d{2}-\d{4}') THEN 'DD-MM-YYYY'
       WHEN regexp_full_match(nullif(last_price_revision, ''), '\d{2}/\d{2}/\d{4}') THEN 'DD/MM/YYYY'
       WHEN nullif(last_price_revision, '') IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS date_pattern,
  count(*) AS rows
FROM product_feed GROUP BY 1, 2
UNION ALL
SELECT 'customer_feed.dob' AS column_name,
  CASE WHEN regexp_full_match(nullif(dob, ''), '\d{4}-\d{2}-\d{2}') THEN 'YYYY-MM-DD'
       WHEN regexp_full_match(nullif(dob, ''), '\d{2}-\d{2}-\d{4}') THEN 'DD-MM-YYYY'
       WHEN regexp_full_match(nullif(dob, ''), '\d{2}/\d{2}/\d{4}') THEN 'DD/MM/YYYY'
       WHEN nullif(dob, '') IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS date_pattern,
  count(*) AS rows
FROM customer_feed GROUP BY 1, 2
UNION ALL
SELECT 'customer_feed.onboard_date' AS column_name,
  CASE WHEN regexp_full_match(nullif(onboard_date, ''), '\d{4}-\d{2}-\d{2}') THEN 'YYYY-MM-DD'
       WHEN regexp_full_match(nullif(onboard_date, ''), '\d{2}-\d{2}-\d{4}') THEN 'DD-MM-YYYY'
       WHEN regexp_full_match(nullif(onboard_date, ''), '\d{2}/\d{2}/\d{4}') THEN 'DD/MM/YYYY'
       WHEN nullif(onboard_date, '') IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS date_pattern,
  count(*) AS rows
FROM customer_feed GROUP BY 1, 2
