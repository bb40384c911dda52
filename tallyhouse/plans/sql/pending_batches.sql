-- pending batches
SELECT CAST(batch_folder AS DATE) AS batch_date, count(*) AS files, max(arrived_at) AS latest_arrival
FROM feed_files
WHERE regexp_full_match(batch_folder, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(batch_folder AS DATE) IS NOT NULL
  AND file_name IN ('store_information.csv', 'product_master.csv', 'customer_management_system.csv', 'sales_transaction.csv')
GROUP BY 1 ORDER BY 1
