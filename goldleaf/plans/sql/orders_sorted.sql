SELECT order_id, customer_id, amount, ingest_ts FROM (SELECT order_id, customer_id, ingest_ts, lower(trim(region, ' ')) AS region_clean, TRY_CAST(amount AS DOUBLE) AS amount FROM order_raw WHERE regexp_full_match(amount, '[0-9]+')) ORDER BY order_id
