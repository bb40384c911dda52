-- calendar coverage
-- include file_verdicts
-- include landed_feeds
-- include masters
customer_kept AS (
  SELECT customer_id, customer_name, CAST(strptime(dob, '%d-%m-%Y') AS DATE) AS dob, gender, kyc_type, kyc_number,
    CAST(strptime(onboard_date, '%d-%m-%Y') AS DATE) AS onboard_date, status, loyalty_tier, city, state, country, email,
    replace(phone, '-', '') AS phone, CASE gdpr_opt_out WHEN 'Y' THEN true WHEN 'N' THEN false END AS gdpr_opt_out, batch_date FROM customer_ranked WHERE rn = 1
), customer_seq AS (
  SELECT *, row_number() OVER w AS pos, lag(customer_name) OVER w AS prev_customer_name, lag(dob) OVER w AS prev_dob, lag(gender) OVER w AS prev_gender, lag(kyc_type) OVER w AS prev_kyc_type, lag(kyc_number) OVER w AS prev_kyc_number, lag(onboard_date) OVER w AS prev_onboard_date, lag(status) OVER w AS prev_status, lag(loyalty_tier) OVER w AS prev_loyalty_tier, lag(city) OVER w AS prev_city, lag(state) OVER w AS prev_state, lag(country) OVER w AS prev_country, lag(email) OVER w AS prev_email, lag(phone) OVER w AS prev_phone, lag(gdpr_opt_out) OVER w AS prev_gdpr_opt_out
  FROM customer_kept WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)
), customer_versions AS (
  SELECT customer_id, customer_name, dob, gender, kyc_type, kyc_number, onboard_date, status, loyalty_tier, city, state, country, email, phone, gdpr_opt_out, batch_date AS opened_batch,
         lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS closed_batch
  FROM customer_seq WHERE pos = 1 OR customer_name IS DISTINCT FROM prev_customer_name OR dob IS DISTINCT FROM prev_dob OR gender IS DISTINCT FROM prev_gender OR kyc_type IS DISTINCT FROM prev_kyc_type OR kyc_number IS DISTINCT FROM prev_kyc_number OR onboard_date IS DISTINCT FROM prev_onboard_date OR status IS DISTINCT FROM prev_status OR loyalty_tier IS DISTINCT FROM prev_loyalty_tier OR city IS DISTINCT FROM prev_city OR state IS DISTINCT FROM prev_state OR country IS DISTINCT FROM prev_country OR email IS DISTINCT FROM prev_email OR phone IS DISTINCT FROM prev_phone OR gdpr_opt_out IS DISTINCT FROM prev_gdpr_opt_out
), customer_dim AS (
  SELECT row_number() OVER (ORDER BY opened_batch, customer_id) AS customer_key, customer_id, customer_name, dob, gender, kyc_type, kyc_number, onboard_date, status, loyalty_tier, city, state, country, email, phone, gdpr_opt_out,
         CASE WHEN opened_batch = (SELECT min(batch_date) FROM verdicts WHERE verdict = 'accepted') THEN onboard_date ELSE opened_batch END AS valid_from,
         coalesce(CAST(closed_batch - 1 AS DATE), DATE '9999-12-31') AS valid_to,
         closed_batch IS NULL AS is_current, opened_batch, closed_batch
  FROM customer_versions
  UNION ALL
  SELECT -1, 'UNKNOWN', 'Unknown Customer', NULL AS dob, NULL AS gender, NULL AS kyc_type, NULL AS kyc_number, NULL AS onboard_date, NULL AS status, NULL AS loyalty_tier, NULL AS city, NULL AS state, NULL AS country, NULL AS email, NULL AS phone, NULL AS gdpr_opt_out, DATE '1900-01-01', DATE '9999-12-31', true, NULL, NULL
)
SELECT count(*) AS missing_sales FROM staged
WHERE CAST(transaction_ts AS DATE) NOT BETWEEN DATE '1970-01-01' AND DATE '2035-12-31'
