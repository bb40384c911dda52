-- calendar check
SELECT count(*) AS row_count, CAST(max(d) - min(d) + 1 AS BIGINT) AS expected_count,
       bool_or(d = DATE '2025-01-01') AS has_as_of
FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '1970-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(g))
