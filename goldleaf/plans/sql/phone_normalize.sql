SELECT cust_id, snapshot_ts, phone, substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7, 4) AS phone_clean
FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM customer_snapshot) WHERE length(d) = 10
