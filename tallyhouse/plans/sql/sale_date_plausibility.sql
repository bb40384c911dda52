-- sale date plausibility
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
)
SELECT s.source_file, s.line_no, s.sales_id, s.transaction_ts, s.store_id, st.opening_date
FROM (SELECT *, CAST(replace(transaction_ts, 'T', ' ') AS TIMESTAMP) AS ts
      FROM (SELECT nullif(sales_id, '') AS sales_id, nullif(transaction_ts, '') AS transaction_ts,
                   nullif(store_id, '') AS store_id, source_file, line_no FROM sales_feed)
      WHERE regexp_full_match(transaction_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
        AND TRY_CAST(replace(transaction_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL) s
LEFT JOIN (SELECT store_id, CAST(opening_date AS DATE) AS opening_date FROM store_latest) st ON st.store_id = s.store_id
WHERE CAST(s.ts AS DATE) > DATE '2025-01-01' OR CAST(s.ts AS DATE) < st.opening_date
