SELECT order_id, amount, CAST(dense_rank() OVER (ORDER BY amount DESC) AS INTEGER) AS amount_dense_rank FROM (SELECT order_id, customer_id, ingest_ts, lower(trim(region, ' ')) AS region_clean, TRY_CAST(amount AS DOUBLE) AS amount FROM order_raw WHERE regexp_full_match(amount, '[0-9]+'))
