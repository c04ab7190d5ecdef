WITH o AS (
  SELECT ingest_ts, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS order_date_clean
  FROM order_raw)
SELECT order_date_clean,
       count(*) FILTER (ingest_ts < order_date_clean + INTERVAL 31 DAY) AS counted_rows,
       count(*) FILTER (ingest_ts >= order_date_clean + INTERVAL 1 DAY
                        AND ingest_ts < order_date_clean + INTERVAL 31 DAY) AS late_counted_rows,
       count(*) FILTER (ingest_ts >= order_date_clean + INTERVAL 31 DAY) AS dropped_rows
FROM o WHERE order_date_clean IS NOT NULL GROUP BY order_date_clean
