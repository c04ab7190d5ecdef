SELECT order_id, customer_id, region, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean, 'High' AS value_tier FROM order_raw WHERE region = 'East' AND CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END > 1000
