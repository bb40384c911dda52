-- product rejects
-- include file_verdicts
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
)
SELECT batch_date, source_file, line_no, reason AS reject_reason, product_code, product_sk, launch_date, last_price_revision, mrp, tax_pct
FROM product_classified WHERE reason IS NOT NULL
UNION ALL
SELECT batch_date, source_file, line_no, 'duplicate_key_in_batch', product_code, product_sk, launch_date, last_price_revision, mrp, tax_pct
FROM product_ranked WHERE rn > 1
