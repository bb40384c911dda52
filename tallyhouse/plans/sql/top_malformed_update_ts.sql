-- top malformed update ts
SELECT v AS value, count(*) AS rows
FROM (SELECT nullif(last_updated_ts, '') AS v FROM customer_feed)
WHERE v IS NOT NULL AND NOT regexp_matches(v, '^\d{4}-\d{2}-\d{2}')
GROUP BY v ORDER BY rows DESC, value LIMIT 30
