WITH versions AS (
  SELECT cust_id, name, location, start_ts,
         least(end_ts, lead(start_ts) OVER (PARTITION BY cust_id ORDER BY start_ts, end_ts NULLS FIRST, name NULLS FIRST, location NULLS FIRST)) AS end_ts
  FROM customer_dim
)
SELECT o.order_id, o.customer_id, o.ingest_ts, d.start_ts AS version_start_ts, d.name, d.location
FROM order_raw o
LEFT JOIN versions d
  ON o.customer_id = d.cust_id AND d.start_ts <= o.ingest_ts AND (d.end_ts IS NULL OR o.ingest_ts < d.end_ts)
