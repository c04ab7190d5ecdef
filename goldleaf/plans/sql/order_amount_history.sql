WITH event AS (
  SELECT order_id, ingest_ts AS moment, 0 AS rank,
         CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount
  FROM order_raw
  UNION ALL SELECT order_id, changed_at, 1, CAST(amount AS DOUBLE) FROM order_change),
state AS (
  SELECT order_id, moment, amount FROM event
  QUALIFY row_number() OVER (PARTITION BY order_id, moment ORDER BY rank DESC, amount DESC NULLS LAST) = 1),
version AS (
  SELECT order_id, moment, amount FROM state
  WINDOW w AS (PARTITION BY order_id ORDER BY moment)
  QUALIFY row_number() OVER w = 1 OR amount IS DISTINCT FROM lag(amount) OVER w)
SELECT order_id, amount, moment AS valid_from, lead(moment) OVER (PARTITION BY order_id ORDER BY moment) AS valid_to
FROM version
