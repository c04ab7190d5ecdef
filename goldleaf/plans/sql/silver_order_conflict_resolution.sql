WITH landed AS (
  SELECT order_id, ingest_ts, upper(status) AS status_clean,
         CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount
  FROM order_raw),
last_landed AS (
  SELECT order_id, amount, status_clean FROM landed
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY ingest_ts DESC, amount DESC NULLS LAST, status_clean DESC NULLS LAST) = 1),
change AS (
  SELECT order_id, CAST(amount AS DOUBLE) AS new_amount FROM order_change
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, amount DESC NULLS LAST) = 1),
merged AS (
  SELECT l.order_id, CASE WHEN c.order_id IS NULL THEN l.amount ELSE c.new_amount END AS amount_usd
  FROM landed l LEFT JOIN change c ON l.order_id = c.order_id
  UNION ALL SELECT order_id, new_amount FROM change WHERE order_id NOT IN (SELECT order_id FROM landed)),
totals AS (SELECT order_id, count(*) AS merge_rows, sum(amount_usd) AS merge_total FROM merged GROUP BY order_id)
SELECT t.order_id, l.amount, CASE WHEN c.order_id IS NULL THEN l.amount ELSE c.new_amount END AS amount_usd,
       l.status_clean, t.merge_rows, t.merge_total
FROM totals t LEFT JOIN last_landed l ON t.order_id = l.order_id LEFT JOIN change c ON t.order_id = c.order_id
