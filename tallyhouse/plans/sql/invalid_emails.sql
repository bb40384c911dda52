-- invalid emails
SELECT customer_id, email, count(*) AS rows
FROM (SELECT nullif(customer_sk, '') AS customer_sk, nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name, nullif(dob, '') AS dob, nullif(gender, '') AS gender, nullif(kyc_type, '') AS kyc_type, nullif(kyc_number, '') AS kyc_number, nullif(onboard_date, '') AS onboard_date, nullif(status, '') AS status, nullif(loyalty_tier, '') AS loyalty_tier, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(last_updated_ts, '') AS last_updated_ts, nullif(gdpr_opt_out, '') AS gdpr_opt_out, batch_date, source_file, line_no FROM customer_feed)
WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
GROUP BY customer_id, email
