-- constraint violations
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT 'stage_key_unique' AS rule,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM store_latest GROUP BY store_id HAVING count(*) > 1))
     + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_latest GROUP BY product_code HAVING count(*) > 1))
     + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_latest GROUP BY customer_id HAVING count(*) > 1))
     + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staged GROUP BY sales_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dim_date_key_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cal GROUP BY date_key HAVING count(*) > 1))
UNION ALL SELECT 'dim_key_unique',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM store_dim GROUP BY store_key HAVING count(*) > 1))
     + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_dim GROUP BY product_key HAVING count(*) > 1))
     + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customer_dim GROUP BY customer_key HAVING count(*) > 1))
UNION ALL SELECT 'fact_key_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact GROUP BY sales_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_not_null', (SELECT count(*) FROM product_dim WHERE valid_from IS NULL OR valid_to IS NULL OR is_current IS NULL)
                               + (SELECT count(*) FROM customer_dim WHERE valid_from IS NULL OR valid_to IS NULL OR is_current IS NULL)
UNION ALL SELECT 'fact_date_ref', (SELECT count(*) FROM fact WHERE date_key NOT IN (SELECT date_key FROM cal))
UNION ALL SELECT 'fact_customer_ref', (SELECT count(*) FROM fact WHERE customer_key NOT IN (SELECT customer_key FROM customer_dim))
UNION ALL SELECT 'fact_product_ref', (SELECT count(*) FROM fact WHERE product_key NOT IN (SELECT product_key FROM product_dim))
UNION ALL SELECT 'fact_store_ref', (SELECT count(*) FROM fact WHERE store_key NOT IN (SELECT store_key FROM store_dim))
