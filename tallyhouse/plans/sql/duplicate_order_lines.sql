-- duplicate order lines
SELECT batch_date, nullif(order_id, '') AS order_id, nullif(product_code, '') AS product_code, count(*) AS lines
FROM sales_feed GROUP BY 1, 2, 3 HAVING count(*) > 1
