WITH landed AS (
  SELECT order_id, ingest_ts, lower(trim(region, ' ')) AS region_clean,
    CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean,
    CASE WHEN regexp_full_match(trim(order_date, E' \t\n\x0b\f\r'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(trim(order_date, E' \t\n\x0b\f\r') AS DATE) END AS order_date_clean
  FROM order_raw),
latest AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC, amount_clean DESC NULLS LAST,
    order_date_clean DESC NULLS LAST, region_clean DESC NULLS LAST) = 1)
SELECT order_date_clean, region_clean, sum(amount_clean) AS revenue, count(*) AS orders
FROM latest WHERE amount_clean > 0 AND order_date_clean IS NOT NULL
GROUP BY order_date_clean, region_clean
