-- control totals
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT s AS staging_total, f AS fact_total, CAST(s - f AS DECIMAL(22,2)) AS difference FROM (
  SELECT (SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(22,2)) FROM staged) AS s,
         (SELECT CAST(coalesce(sum(net_amount), 0) AS DECIMAL(22,2)) FROM fact) AS f)
