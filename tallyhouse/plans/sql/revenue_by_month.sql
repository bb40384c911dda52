-- revenue by month
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT year, month_name, CAST(sum(net_amount) AS DECIMAL(22,2)) AS total_revenue, count(*) AS num_transactions
FROM fact JOIN cal USING (date_key) GROUP BY year, month_num, month_name ORDER BY year, month_num
