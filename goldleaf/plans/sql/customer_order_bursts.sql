WITH placed AS (
  SELECT customer_id, order_id, min(ingest_ts) AS placed_at FROM order_raw WHERE customer_id IS NOT NULL GROUP BY 1, 2),
marked AS (
  SELECT *, CASE WHEN placed_at <= lag(placed_at) OVER w + INTERVAL 6 HOUR THEN 0 ELSE 1 END AS starts
  FROM placed WINDOW w AS (PARTITION BY customer_id ORDER BY placed_at, order_id)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS run FROM marked)
SELECT customer_id, min(placed_at) AS burst_start, max(placed_at) AS burst_end, count(*) AS orders
FROM runs GROUP BY customer_id, run HAVING count(*) >= 3
