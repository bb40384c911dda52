-- duplicate identities
SELECT 'kyc_number' AS identity_column, v AS value, count(DISTINCT id) AS customers
FROM (SELECT nullif(kyc_number, '') AS v, nullif(customer_id, '') AS id FROM customer_feed)
WHERE id IS NOT NULL AND v IS NOT NULL GROUP BY v HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'email' AS identity_column, v AS value, count(DISTINCT id) AS customers
FROM (SELECT nullif(email, '') AS v, nullif(customer_id, '') AS id FROM customer_feed)
WHERE id IS NOT NULL AND v IS NOT NULL GROUP BY v HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'phone' AS identity_column, v AS value, count(DISTINCT id) AS customers
FROM (SELECT nullif(phone, '') AS v, nullif(customer_id, '') AS id FROM customer_feed)
WHERE id IS NOT NULL GROUP BY v HAVING count(DISTINCT id) > 1
