-- customer summary
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month_num, rpad(strftime(d, '%B'), 9, ' ') AS month_name
  FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
)
SELECT d.customer_id, d.customer_name,
       CASE WHEN d.gdpr_opt_out THEN 'REDACTED' ELSE d.email END AS email,
       CASE WHEN d.gdpr_opt_out THEN 'REDACTED' ELSE d.phone END AS phone,
       d.city, d.state, d.loyalty_tier, d.status, d.gdpr_opt_out,
       count(f.sales_id) AS num_transactions, CAST(coalesce(sum(f.net_amount), 0) AS DECIMAL(22,2)) AS lifetime_value,
       CAST(strptime(CAST(max(f.date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS last_purchase_date
FROM customer_dim d LEFT JOIN fact f ON f.customer_key = d.customer_key
WHERE d.is_current AND d.customer_key <> -1
GROUP BY ALL
