SELECT *, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean, lower(trim(region, ' ')) AS region_clean FROM order_raw WHERE lower(trim(region, ' ')) = 'east'
