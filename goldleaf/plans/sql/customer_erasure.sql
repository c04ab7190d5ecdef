WITH theirs AS (SELECT DISTINCT order_id FROM order_raw WHERE customer_id IN (1000042, 2000000001)),
held AS (
  SELECT 'order_raw' AS table_name, order_id IN (SELECT order_id FROM theirs) AS erased FROM order_raw
  UNION ALL SELECT 'order_line', order_id IN (SELECT order_id FROM theirs) FROM order_line
  UNION ALL SELECT 'order_change', order_id IN (SELECT order_id FROM theirs) FROM order_change
  UNION ALL SELECT 'customer_snapshot', cust_id IN (1000042, 2000000001) FROM customer_snapshot
  UNION ALL SELECT 'customer_dim', cust_id IN (1000042, 2000000001) FROM customer_dim)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_removed, count(*) FILTER (NOT erased) AS rows_after
FROM held GROUP BY 1
