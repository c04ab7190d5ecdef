WITH landings AS (
  SELECT DISTINCT order_id, ingest_ts, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean
  FROM order_raw),
changes AS (SELECT DISTINCT * FROM order_change)
SELECT c.order_id, c.changed_at, c.change_source, c.amount AS change_amount, l.ingest_ts, l.amount_clean
FROM changes c LEFT JOIN landings l
  ON l.order_id = c.order_id AND c.changed_at BETWEEN l.ingest_ts AND l.ingest_ts + INTERVAL 30 DAY
