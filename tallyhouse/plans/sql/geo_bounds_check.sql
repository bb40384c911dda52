-- geo bounds check
SELECT source_file, line_no, store_id, latitude, longitude
FROM (SELECT nullif(store_id, '') AS store_id, nullif(store_name, '') AS store_name, nullif(region, '') AS region, nullif(ownership_model, '') AS ownership_model, nullif(opening_date, '') AS opening_date, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude, nullif(store_status, '') AS store_status, batch_date, source_file, line_no FROM store_feed)
WHERE (latitude IS NOT NULL AND NOT regexp_full_match(latitude, '-?\d+(\.\d+)?'))
   OR (longitude IS NOT NULL AND NOT regexp_full_match(longitude, '-?\d+(\.\d+)?'))
   OR (regexp_full_match(latitude, '-?\d+(\.\d+)?') AND NOT coalesce(TRY_CAST(latitude AS DECIMAL(38,18)) BETWEEN 6 AND 38, false))
   OR (regexp_full_match(longitude, '-?\d+(\.\d+)?') AND NOT coalesce(TRY_CAST(longitude AS DECIMAL(38,18)) BETWEEN 68 AND 98, false))
