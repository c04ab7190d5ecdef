WITH cleaned AS (
  SELECT order_id, ingest_ts, upper(status) AS status_clean,
         CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean,
         CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM order_raw),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts, amount_clean DESC NULLS LAST, day DESC NULLS LAST, status_clean DESC NULLS LAST) AS early,
         row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC, amount_clean DESC NULLS LAST, day DESC NULLS LAST, status_clean DESC NULLS LAST) AS late
  FROM cleaned),
valid AS (SELECT * FROM ranked WHERE amount_clean > 0 AND day IS NOT NULL),
a AS (SELECT * FROM valid WHERE early = 1),
b AS (SELECT * FROM valid WHERE late = 1)
SELECT coalesce(a.order_id, b.order_id) AS order_id,
       CASE WHEN a.order_id IS NULL THEN 'inserted' WHEN b.order_id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       a.amount_clean AS amount_before, b.amount_clean AS amount_after, a.day AS date_before, b.day AS date_after,
       a.status_clean AS status_before, b.status_clean AS status_after
FROM a FULL JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL OR a.amount_clean IS DISTINCT FROM b.amount_clean
   OR a.day IS DISTINCT FROM b.day OR a.status_clean IS DISTINCT FROM b.status_clean
