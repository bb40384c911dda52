-- bad measure counts
SELECT
  count(*) FILTER (WHERE quantity IS NOT NULL AND (NOT regexp_full_match(quantity, '\d+') OR TRY_CAST(quantity AS DECIMAL(38,0)) = 0)) AS bad_quantity,
  count(*) FILTER (WHERE gross_amount IS NOT NULL AND NOT regexp_full_match(gross_amount, '\d+(\.\d+)?')) AS bad_gross_amount,
  count(*) FILTER (WHERE discount_amount IS NOT NULL AND NOT regexp_full_match(discount_amount, '\d+(\.\d+)?')) AS bad_discount,
  count(*) FILTER (WHERE tax_amount IS NOT NULL AND NOT regexp_full_match(tax_amount, '\d+(\.\d+)?')) AS bad_tax,
  count(*) FILTER (WHERE net_amount IS NOT NULL AND NOT regexp_full_match(net_amount, '\d+(\.\d+)?')) AS bad_net_amount
FROM (SELECT nullif(sales_id, '') AS sales_id, nullif(order_id, '') AS order_id, nullif(transaction_ts, '') AS transaction_ts, nullif(sales_channel, '') AS sales_channel, nullif(customer_id, '') AS customer_id, nullif(product_code, '') AS product_code, nullif(store_id, '') AS store_id, nullif(quantity, '') AS quantity, nullif(gross_amount, '') AS gross_amount, nullif(discount_amount, '') AS discount_amount, nullif(tax_amount, '') AS tax_amount, nullif(net_amount, '') AS net_amount, nullif(payment_mode, '') AS payment_mode, nullif(order_status, '') AS order_status, nullif(return_reason, '') AS return_reason, batch_date, source_file, line_no FROM sales_feed)
