-- numeric range check
SELECT 'mrp' AS "check", source_file, line_no, product_code, mrp AS value
FROM (SELECT nullif(product_sk, '') AS product_sk, nullif(product_code, '') AS product_code, nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, nullif(brand, '') AS brand, nullif(launch_date, '') AS launch_date, nullif(mrp, '') AS mrp, nullif(tax_pct, '') AS tax_pct, nullif(product_status, '') AS product_status, nullif(last_price_revision, '') AS last_price_revision, batch_date, source_file, line_no FROM product_feed)
WHERE mrp IS NOT NULL AND (NOT regexp_full_match(mrp, '\d+(\.\d+)?') OR TRY_CAST(mrp AS DECIMAL(38,18)) <= 0)
UNION ALL
SELECT 'tax_pct', source_file, line_no, product_code, tax_pct
FROM (SELECT nullif(product_sk, '') AS product_sk, nullif(product_code, '') AS product_code, nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(subcategory, '') AS subcategory, nullif(brand, '') AS brand, nullif(launch_date, '') AS launch_date, nullif(mrp, '') AS mrp, nullif(tax_pct, '') AS tax_pct, nullif(product_status, '') AS product_status, nullif(last_price_revision, '') AS last_price_revision, batch_date, source_file, line_no FROM product_feed)
WHERE tax_pct IS NOT NULL AND (NOT regexp_full_match(tax_pct, '\d+(\.\d+)?') OR NOT coalesce(TRY_CAST(tax_pct AS DECIMAL(38,18)) BETWEEN 0 AND 50, false))
