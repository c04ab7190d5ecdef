SELECT order_id, amount, CASE WHEN amount_usd > 200 THEN amount_usd * 0.9 ELSE amount_usd END AS amount_usd FROM (SELECT order_id, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END * 1.00 AS amount_usd FROM order_raw)
