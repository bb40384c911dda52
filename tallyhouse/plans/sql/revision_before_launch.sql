-- revision before launch
SELECT source_file, line_no, product_code, launch_date, last_price_revision
FROM (SELECT nullif(product_sk, '') AS product_sk, nullif(product_code, '') AS product_code, nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, nullif(brand, '') AS brand, nullif(launch_date, '') AS launch_date, nullif(mrp, '') AS mrp, nullif(tax_pct, '') AS tax_pct, nullif(product_status, '') AS product_status, nullif(last_price_revision, '') AS last_price_revision, batch_date, source_file, line_no FROM product_feed)
WHERE regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(last_price_revision, '\d{4}-\d{2}-\d{2}')
  AND TRY_CAST(last_price_revision AS DATE) < TRY_CAST(launch_date AS DATE)
