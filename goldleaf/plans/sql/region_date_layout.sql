SELECT order_id, customer_id, amount, lower(trim(region, ' ')) AS region_clean, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS order_date_clean, ingest_ts FROM order_raw
