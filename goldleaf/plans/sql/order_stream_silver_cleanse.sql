SELECT order_id, customer_id, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS order_date_clean, CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount_clean, upper(status) AS status_clean, lower(trim(region, ' ')) AS region_clean, ingest_ts
FROM order_raw WHERE CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END > 0 AND CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END IS NOT NULL
