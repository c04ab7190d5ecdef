WITH old AS (SELECT customer_id, sum(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END) AS t FROM order_raw WHERE ingest_ts < TIMESTAMP '2025-01-01' GROUP BY customer_id),
new AS (SELECT customer_id, sum(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END) AS t FROM order_raw WHERE ingest_ts >= TIMESTAMP '2025-01-01' GROUP BY customer_id)
SELECT customer_id, t AS sum_amount_clean FROM new
UNION ALL SELECT customer_id, t FROM old WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.customer_id IS NOT DISTINCT FROM old.customer_id)
