WITH landings AS (
  SELECT order_id, ingest_ts, coalesce(bool_or(upper(trim(status, ' ')) IN ('NEW', 'PENDING')), false) AS waiting
  FROM order_raw GROUP BY 1, 2),
followed AS (SELECT *, lead(ingest_ts) OVER (PARTITION BY order_id ORDER BY ingest_ts) AS next FROM landings)
SELECT order_id, ingest_ts AS waiting_since, ingest_ts + INTERVAL 24 HOUR AS stuck_at, next AS resolved_at
FROM followed
WHERE waiting AND (next IS NULL OR next > ingest_ts + INTERVAL 24 HOUR)
  AND (SELECT max(ingest_ts) FROM order_raw) > ingest_ts + INTERVAL 24 HOUR
