-- update ts census
SELECT CASE WHEN regexp_matches(v, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN 'FULL_TIMESTAMP'
            WHEN regexp_full_match(v, '\d{2}:\d{2}(\.\d+)?') THEN 'TIME_ONLY_TRUNCATED'
            WHEN v IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS ts_pattern,
       count(*) AS rows
FROM (SELECT nullif(last_updated_ts, '') AS v FROM customer_feed) GROUP BY 1
