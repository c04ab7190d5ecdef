WITH landed AS (
  SELECT order_id, ingest_ts, ingest_ts >= TIMESTAMP '2025-01-01' AS late,
    CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean,
    CASE WHEN regexp_full_match(trim(order_date, E' \t\n\x0b\f\r'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(trim(order_date, E' \t\n\x0b\f\r') AS DATE) END AS order_date_clean
  FROM order_raw),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC, amount_clean DESC NULLS LAST,
              order_date_clean DESC NULLS LAST) AS nth,
         row_number() OVER (PARTITION BY order_id, late ORDER BY ingest_ts DESC, amount_clean DESC NULLS LAST,
              order_date_clean DESC NULLS LAST) AS nth_of_part,
         bool_or(late) OVER (PARTITION BY order_id) AS touched
  FROM landed),
silver AS (
  SELECT date_trunc('month', order_date_clean)::DATE AS order_month, touched, amount_clean,
         NOT late AND nth_of_part = 1 AS in_before, nth = 1 AS in_after
  FROM ranked WHERE amount_clean > 0 AND order_date_clean IS NOT NULL)
SELECT order_month, count(*) FILTER (in_before) AS orders_before, count(*) FILTER (in_after) AS orders_after,
       sum(amount_clean) FILTER (in_after) AS revenue_after, bool_or(touched) AS rewritten
FROM silver WHERE in_before OR in_after GROUP BY order_month
