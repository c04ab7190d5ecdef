SELECT order_id, region_clean, amount, CAST(rank() OVER (PARTITION BY region_clean ORDER BY amount DESC) AS INTEGER) AS region_rank FROM (SELECT order_id, customer_id, ingest_ts, lower(trim(region, ' ')) AS region_clean, TRY_CAST(amount AS DOUBLE) AS amount FROM order_raw WHERE regexp_full_match(amount, '[0-9]+'))
