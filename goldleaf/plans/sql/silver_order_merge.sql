WITH s AS (SELECT order_id, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END * 1.00 AS amount_usd FROM order_raw), c AS (SELECT order_id, amount FROM (
  SELECT order_id, amount, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, amount DESC NULLS LAST) AS rn
  FROM order_change) WHERE rn = 1)
SELECT s.order_id, s.amount, CASE WHEN c.order_id IS NOT NULL THEN CAST(c.amount AS DOUBLE) ELSE s.amount_usd END AS amount_usd
FROM s LEFT JOIN c ON s.order_id = c.order_id
UNION ALL SELECT c.order_id, NULL, CAST(c.amount AS DOUBLE) FROM c WHERE c.order_id NOT IN (SELECT order_id FROM s)
