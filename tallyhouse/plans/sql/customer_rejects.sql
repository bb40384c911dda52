-- customer rejects
-- include file_verdicts
customer_landed AS (
  SELECT nullif(customer_sk, '') AS customer_sk, nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name, nullif(dob, '') AS dob, nullif(gender, '') AS gender, nullif(kyc_type, '') AS kyc_type, nullif(kyc_number, '') AS kyc_number, nullif(onboard_date, '') AS onboard_date, nullif(status, '') AS status, nullif(loyalty_tier, '') AS loyalty_tier, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(last_updated_ts, '') AS last_updated_ts, nullif(gdpr_opt_out, '') AS gdpr_opt_out, batch_date, source_file, line_no FROM customer_feed
  WHERE source_file IN (SELECT file_path FROM verdicts WHERE verdict = 'accepted')
), customer_classified AS (
  SELECT *, CASE WHEN (customer_sk IS NOT NULL AND NOT regexp_full_match(customer_sk, '\d+')) OR (dob IS NOT NULL AND NOT regexp_full_match(dob, '\d{2}-\d{2}-\d{4}')) OR (onboard_date IS NOT NULL AND NOT regexp_full_match(onboard_date, '\d{2}-\d{2}-\d{4}'))
         THEN 'invalid_date_or_sk'
       WHEN customer_id IS NULL OR customer_sk IS NULL OR dob IS NULL OR onboard_date IS NULL
         THEN 'missing_required_field'
       WHEN try_strptime(dob, '%d-%m-%Y') IS NULL OR try_strptime(onboard_date, '%d-%m-%Y') IS NULL
            OR TRY_CAST(customer_sk AS INTEGER) IS NULL THEN 'uncastable_value' END AS reason FROM customer_landed
), customer_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, customer_id
                               ORDER BY TRY_CAST(customer_sk AS INTEGER), customer_sk NULLS FIRST, customer_id NULLS FIRST, customer_name NULLS FIRST, dob NULLS FIRST, gender NULLS FIRST, kyc_type NULLS FIRST, kyc_number NULLS FIRST, onboard_date NULLS FIRST, status NULLS FIRST, loyalty_tier NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, last_updated_ts NULLS FIRST, gdpr_opt_out NULLS FIRST, source_file, line_no) AS rn
  FROM customer_classified WHERE reason IS NULL
), customer_latest AS (
  SELECT * FROM customer_ranked WHERE rn = 1
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC) = 1
)
SELECT batch_date, source_file, line_no, reason AS reject_reason, customer_sk, customer_id, customer_name, kyc_number, email, phone, dob, onboard_date
FROM customer_classified WHERE reason IS NOT NULL
UNION ALL
SELECT batch_date, source_file, line_no, 'duplicate_customer_id_in_batch', customer_sk, customer_id, customer_name, kyc_number, email, phone, dob, onboard_date
FROM customer_ranked WHERE rn > 1
