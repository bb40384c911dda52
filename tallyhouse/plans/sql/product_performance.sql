-- product performance
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT d.product_code, d.product_name, d.category, d.subcategory, d.brand, d.product_status,
       count(*) AS num_transactions, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS total_net_revenue,
       CAST(CAST(CASE WHEN count(f.net_amount) = 0 THEN NULL WHEN sum(f.net_amount) >= 0 THEN (2 * CAST(sum(f.net_amount) * 100 AS HUGEINT) + count(f.net_amount)) // (2 * count(f.net_amount)) ELSE -((2 * CAST(-sum(f.net_amount) * 100 AS HUGEINT) + count(f.net_amount)) // (2 * count(f.net_amount))) END AS DECIMAL(22,0)) / 100 AS DECIMAL(22,2)) AS avg_transaction_value
FROM fact f JOIN product_dim d ON d.product_key = f.product_key WHERE f.product_key <> -1
GROUP BY d.product_code, d.product_name, d.category, d.subcategory, d.brand, d.product_status
