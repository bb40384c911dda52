-- sale ts census
SELECT CASE WHEN regexp_matches(v, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN 'FULL_TIMESTAMP'
            WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') THEN 'DATE_ONLY'
            WHEN regexp_matches(v, '^\d{2}-\d{2}-\d{4}') THEN 'DD-MM-YYYY_VARIANT'
            WHEN v IS NULL THEN 'BLANK' ELSE 'OTHER/UNKNOWN' END AS ts_pattern,
       count(*) AS rows
FROM (SELECT nullif(transaction_ts, '') AS v FROM sales_feed) GROUP BY 1
