WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', day) AS DATE) AS m
  FROM (SELECT customer_id, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean,
               CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
        FROM order_raw)
  WHERE amount_clean > 0 AND day IS NOT NULL AND customer_id IS NOT NULL),
cohort AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
counts AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, count(*) AS customers
  FROM cohort GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, a.customers, a.customers / b.customers AS retention
FROM counts a JOIN counts b ON a.cohort_month = b.cohort_month AND b.months_since = 0
