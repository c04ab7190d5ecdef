SELECT customer_id, sum(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END) AS sum_amount_clean FROM order_raw GROUP BY customer_id
