WITH cleaned AS (
  SELECT order_id, customer_id, ingest_ts,
         CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean,
         CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM order_raw),
latest AS (
  SELECT * FROM cleaned QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ingest_ts DESC, amount_clean DESC NULLS LAST, day DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
scored AS (
  SELECT customer_id, max(day) AS last_order_date, count(*) AS orders, sum(amount_clean) AS revenue
  FROM latest WHERE amount_clean > 0 AND day IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY last_order_date) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM scored
