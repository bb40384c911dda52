-- warehouse counts
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT 'stage_stores' AS table_name, count(*) AS row_count FROM store_latest
UNION ALL SELECT 'stage_products', count(*) FROM product_latest
UNION ALL SELECT 'stage_customers', count(*) FROM customer_latest
UNION ALL SELECT 'stage_sales', count(*) FROM staged
UNION ALL SELECT 'store_rejects', (SELECT count(*) FROM store_classified WHERE reason IS NOT NULL) + (SELECT count(*) FROM store_ranked WHERE rn > 1)
UNION ALL SELECT 'product_rejects', (SELECT count(*) FROM product_classified WHERE reason IS NOT NULL) + (SELECT count(*) FROM product_ranked WHERE rn > 1)
UNION ALL SELECT 'customer_rejects', (SELECT count(*) FROM customer_classified WHERE reason IS NOT NULL) + (SELECT count(*) FROM customer_ranked WHERE rn > 1)
UNION ALL SELECT 'sales_rejects', (SELECT count(*) FROM sales_classified WHERE reason IS NOT NULL) + (SELECT count(*) FROM sales_ranked WHERE batch_date = first_batch AND rn > 1)
UNION ALL SELECT 'dim_date', count(*) FROM cal
UNION ALL SELECT 'dim_store', count(*) FROM store_dim
UNION ALL SELECT 'dim_product_history', count(*) FROM product_dim
UNION ALL SELECT 'dim_customer_history', count(*) FROM customer_dim
UNION ALL SELECT 'fact_sales', count(*) FROM fact
