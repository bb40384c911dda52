-- price change effect
-- include file_verdicts
-- include landed_feeds
-- include masters
-- include fact
price_seq AS (
  SELECT product_code, valid_from AS changed_on, lag(mrp) OVER (PARTITION BY product_code ORDER BY opened_batch) AS old_mrp,
         mrp AS new_mrp
  FROM product_dim WHERE product_key <> -1
), sold AS (
  SELECT product_code, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day, quantity, net_amount FROM fact WHERE product_key <> -1
)
SELECT p.product_code, p.changed_on, p.old_mrp, p.new_mrp,
       CAST(coalesce(sum(s.quantity) FILTER (WHERE s.day < p.changed_on), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(s.quantity) FILTER (WHERE s.day >= p.changed_on), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(s.net_amount) FILTER (WHERE s.day < p.changed_on), 0) AS DECIMAL(22,2)) AS net_revenue_before,
       CAST(coalesce(sum(s.net_amount) FILTER (WHERE s.day >= p.changed_on), 0) AS DECIMAL(22,2)) AS net_revenue_after
FROM price_seq p
LEFT JOIN sold s ON s.product_code = p.product_code AND s.day >= p.changed_on - 28 AND s.day < p.changed_on + 28
WHERE p.old_mrp <> p.new_mrp
GROUP BY 1, 2, 3, 4
