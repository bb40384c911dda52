staged AS (
SELECT sid AS sales_id, order_id, CAST(replace(transaction_ts, 'T', ' ') AS TIMESTAMP) AS transaction_ts,
       sales_channel, customer_id, product_code, store_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(gross_amount AS DECIMAL(12,2)) AS gross_amount, CAST(discount_amount AS DECIMAL(12,2)) AS discount_amount,
       CAST(tax_amount AS DECIMAL(12,2)) AS tax_amount, CAST(net_amount AS DECIMAL(12,2)) AS net_amount,
       payment_mode, order_status, return_reason,
       CASE WHEN (order_status = 'DELIVERED' AND return_reason IS NOT NULL)
              OR (order_status IN ('RETURNED', 'CANCELLED') AND return_reason IS NULL) THEN 'INCONSISTENT'
            ELSE 'OK' END AS return_reason_dq_flag,
       batch_date
FROM sales_ranked WHERE batch_date = first_batch AND rn = 1
),
store_kept AS (
  SELECT store_id, store_name, region, ownership_model, CAST(opening_date AS DATE) AS opening_date, city, state,
    country, CAST(latitude AS DECIMAL(9,6)) AS latitude, CAST(longitude AS DECIMAL(9,6)) AS longitude, store_status, batch_date FROM store_ranked WHERE rn = 1
), store_dim AS (
  SELECT row_number() OVER (ORDER BY f.first_batch, l.store_id) AS store_key, l.store_id,
         l.store_name, l.region, l.ownership_model, l.opening_date, l.city, l.state, l.country, l.latitude, l.longitude, l.store_status, f.first_batch
  FROM (SELECT store_id, store_name, region, ownership_model, CAST(opening_date AS DATE) AS opening_date, city, state,
    country, CAST(latitude AS DECIMAL(9,6)) AS latitude, CAST(longitude AS DECIMAL(9,6)) AS longitude, store_status FROM store_latest) l
  JOIN (SELECT store_id, min(batch_date) AS first_batch FROM store_kept GROUP BY 1) f USING (store_id)
  UNION ALL
  SELECT -1, 'UNKNOWN', 'Unknown Store', NULL AS region, NULL AS ownership_model, NULL AS opening_date, NULL AS city, NULL AS state, NULL AS country, NULL AS latitude, NULL AS longitude, NULL AS store_status, NULL
),
product_kept AS (
  SELECT product_code, product_name, category, subcategory, brand, CAST(launch_date AS DATE) AS launch_date,
    CAST(mrp AS DECIMAL(10,2)) AS mrp, CAST(tax_pct AS DECIMAL(5,2)) AS tax_pct, product_status,
    CAST(last_price_revision AS DATE) AS last_price_revision, batch_date FROM product_ranked WHERE rn = 1
), product_seq AS (
  SELECT *, row_number() OVER w AS pos, lag(product_name) OVER w AS prev_product_name, lag(category) OVER w AS prev_category, lag(subcategory) OVER w AS prev_subcategory, lag(brand) OVER w AS prev_brand, lag(launch_date) OVER w AS prev_launch_date, lag(mrp) OVER w AS prev_mrp, lag(tax_pct) OVER w AS prev_tax_pct, lag(product_status) OVER w AS prev_product_status, lag(last_price_revision) OVER w AS prev_last_price_revision
  FROM product_kept WINDOW w AS (PARTITION BY product_code ORDER BY batch_date)
), product_versions AS (
  SELECT product_code, product_name, category, subcategory, brand, launch_date, mrp, tax_pct, product_status, last_price_revision, batch_date AS opened_batch,
         lead(batch_date) OVER (PARTITION BY product_code ORDER BY batch_date) AS closed_batch
  FROM product_seq WHERE pos = 1 OR product_name IS DISTINCT FROM prev_product_name OR category IS DISTINCT FROM prev_category OR subcategory IS DISTINCT FROM prev_subcategory OR brand IS DISTINCT FROM prev_brand OR launch_date IS DISTINCT FROM prev_launch_date OR mrp IS DISTINCT FROM prev_mrp OR tax_pct IS DISTINCT FROM prev_tax_pct OR product_status IS DISTINCT FROM prev_product_status OR last_price_revision IS DISTINCT FROM prev_last_price_revision
), product_dim AS (
  SELECT row_number() OVER (ORDER BY opened_batch, product_code) AS product_key, product_code, product_name, category, subcategory, brand, launch_date, mrp, tax_pct, product_status, last_price_revision,
         CASE WHEN opened_batch = (SELECT min(batch_date) FROM verdicts WHERE verdict = 'accepted') THEN launch_date ELSE opened_batch END AS valid_from,
         coalesce(CAST(closed_batch - 1 AS DATE), DATE '9999-12-31') AS valid_to,
         closed_batch IS NULL AS is_current, opened_batch, closed_batch
  FROM product_versions
  UNION ALL
  SELECT -1, 'UNKNOWN', 'Unknown Product', NULL AS category, NULL AS subcategory, NULL AS brand, NULL AS launch_date, NULL AS mrp, NULL AS tax_pct, NULL AS product_status, NULL AS last_price_revision, DATE '1900-01-01', DATE '9999-12-31', true, NULL, NULL
),
