WITH o AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END, 0) <= 0 AS bad_amount,
         CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END IS NULL AS bad_date
  FROM order_raw),
n AS (
  SELECT *, row_number() OVER (PARTITION BY bad_amount OR bad_date, order_id, customer_id, order_date, amount
                               ORDER BY ingest_ts) AS copy
  FROM o)
SELECT CAST(ingest_ts AS DATE) AS landing_date, count(*) AS landed_rows,
       count(*) FILTER (bad_amount) AS bad_amount_rows, count(*) FILTER (bad_date) AS bad_date_rows,
       count(*) FILTER (bad_amount OR bad_date) AS rejected_rows,
       count(*) FILTER (NOT (bad_amount OR bad_date) AND copy > 1) AS repeated_rows,
       count(*) FILTER (NOT (bad_amount OR bad_date) AND copy = 1) AS silver_rows
FROM n GROUP BY 1
