SELECT order_id, ingest_ts, amount, prev_amount, amount - prev_amount AS amount_diff FROM (
  SELECT order_id, ingest_ts, amount, lag(amount) OVER (ORDER BY order_id, ingest_ts, amount) AS prev_amount FROM (SELECT order_id, customer_id, ingest_ts, lower(trim(region, ' ')) AS region_clean, TRY_CAST(amount AS DOUBLE) AS amount FROM order_raw WHERE regexp_full_match(amount, '[0-9]+')))
