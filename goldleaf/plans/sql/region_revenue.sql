SELECT lower(trim(region, ' ')) AS region_clean, sum(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END) AS revenue, count(*) AS orders FROM order_raw GROUP BY 1
