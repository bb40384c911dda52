-- resent sales changes
-- include file_verdicts
-- include landed_feeds
-- include masters
resent AS (
  SELECT r.source_file, r.line_no, r.batch_date, r.sid AS sales_id, s.batch_date AS staged_batch_date,
         list_filter([
           CASE WHEN r.customer_id IS DISTINCT FROM s.customer_id THEN 'customer_id' END,
           CASE WHEN CAST(r.discount_amount AS DECIMAL(12,2)) <> s.discount_amount THEN 'discount_amount' END,
           CASE WHEN CAST(r.gross_amount AS DECIMAL(12,2)) <> s.gross_amount THEN 'gross_amount' END,
           CASE WHEN CAST(r.net_amount AS DECIMAL(12,2)) <> s.net_amount THEN 'net_amount' END,
           CASE WHEN r.order_id IS DISTINCT FROM s.order_id THEN 'order_id' END,
           CASE WHEN r.order_status IS DISTINCT FROM s.order_status THEN 'order_status' END,
           CASE WHEN r.payment_mode IS DISTINCT FROM s.payment_mode THEN 'payment_mode' END,
           CASE WHEN r.product_code IS DISTINCT FROM s.product_code THEN 'product_code' END,
           CASE WHEN CAST(r.quantity AS INTEGER) <> s.quantity THEN 'quantity' END,
           CASE WHEN r.return_reason IS DISTINCT FROM s.return_reason THEN 'return_reason' END,
           CASE WHEN r.sales_channel IS DISTINCT FROM s.sales_channel THEN 'sales_channel' END,
           CASE WHEN r.store_id IS DISTINCT FROM s.store_id THEN 'store_id' END,
           CASE WHEN CAST(r.tax_amount AS DECIMAL(12,2)) <> s.tax_amount THEN 'tax_amount' END,
           CASE WHEN CAST(replace(r.transaction_ts, 'T', ' ') AS TIMESTAMP) <> s.transaction_ts THEN 'transaction_ts' END
         ], lambda c: c IS NOT NULL) AS changed,
         s.net_amount AS staged_net_amount, CAST(r.net_amount AS DECIMAL(12,2)) AS resent_net_amount
  FROM sales_ranked r JOIN staged s ON s.sales_id = r.sid
  WHERE r.batch_date > r.first_batch
)
SELECT * FROM resent WHERE len(changed) > 0
