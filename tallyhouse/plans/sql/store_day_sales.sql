-- store day sales
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT d.store_id, d.store_name, c.full_date AS sale_date, count(*) AS num_transactions,
       CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS total_net_revenue
FROM fact f JOIN store_dim d ON d.store_key = f.store_key JOIN cal c ON c.date_key = f.date_key
WHERE f.store_key <> -1
GROUP BY d.store_key, d.store_id, d.store_name, c.full_date ORDER BY sale_date, store_id
