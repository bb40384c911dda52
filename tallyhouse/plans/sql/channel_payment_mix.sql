-- channel payment mix
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT sales_channel, payment_mode, count(*) AS num_transactions,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS total_net_revenue,
       CAST(CAST(CASE WHEN sum(count(*)) OVER () = 0 THEN NULL WHEN 100 * count(*) >= 0 THEN (2 * CAST(100 * count(*) * 100 AS HUGEINT) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) ELSE -((2 * CAST(-100 * count(*) * 100 AS HUGEINT) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) END AS DECIMAL(22,0)) / 100 AS DECIMAL(5,2)) AS pct_of_all_transactions
FROM fact GROUP BY 1, 2
