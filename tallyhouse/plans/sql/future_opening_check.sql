-- future opening check
SELECT source_file, line_no, store_id, opening_date
FROM (SELECT nullif(store_id, '') AS store_id, nullif(store_name, '') AS store_name, nullif(region, '') AS region, nullif(ownership_model, '') AS ownership_model, nullif(opening_date, '') AS opening_date, nullif(city, '') AS city, nullif(state, '') AS state, nullif(country, '') AS country, nullif(latitude, '') AS latitude, nullif(longitude, '') AS longitude, nullif(store_status, '') AS store_status, batch_date, source_file, line_no FROM store_feed)
WHERE regexp_full_match(opening_date, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(opening_date AS DATE) > DATE '2025-01-01'
