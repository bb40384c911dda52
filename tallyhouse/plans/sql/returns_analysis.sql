-- returns analysis
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT d.category, d.product_name, f.order_status, f.return_reason, count(*) AS num_orders,
       CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS total_value
FROM fact f JOIN product_dim d ON d.product_key = f.product_key
WHERE f.order_status IN ('RETURNED', 'CANCELLED')
GROUP BY 1, 2, 3, 4 ORDER BY num_orders DESC
