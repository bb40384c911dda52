-- dob plausibility
SELECT source_file, line_no, customer_id, dob
FROM (SELECT *, CASE WHEN regexp_full_match(dob, '\d{1,2}-\d{1,2}-\d{4}')
                     THEN TRY_CAST(try_strptime(dob, '%d-%m-%Y') AS DATE) END AS d
      FROM (SELECT nullif(customer_sk, '') AS customer_sk, nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name, nullif(dob, '') AS dob, nullif(gender, '') AS gender, nullif(kyc_type, '') AS kyc_type, nullif(kyc_number, '') AS kyc_number, nullif(onboard_date, '') AS onboard_date, nullif(status, '') AS status, nullif(loyalty_tier, '') AS loyalty_tier, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(last_updated_ts, '') AS last_updated_ts, nullif(gdpr_opt_out, '') AS gdpr_opt_out, batch_date, source_file, line_no FROM customer_feed))
WHERE d > DATE '2025-01-01' OR d < DATE '1925-01-01'
