SELECT order_id, customer_id, order_date_clean, ingest_ts, lateness_days
FROM (
  SELECT order_id, customer_id, ingest_ts,
         CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS order_date_clean
  FROM order_raw) o,
  LATERAL (SELECT CAST(CAST(ingest_ts AS DATE) - order_date_clean AS INTEGER) AS lateness_days)
WHERE lateness_days > 30
