WITH t AS (SELECT order_id, customer_id, CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS order_date, CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS amount, status FROM order_raw), s AS (SELECT avg(CAST(amount AS DOUBLE)) AS m, stddev_samp(CAST(amount AS DOUBLE)) AS sd, count(amount) AS n FROM t)
SELECT t.* FROM t, s WHERE s.n >= 2 AND CAST(t.amount AS DOUBLE) > s.m + 2 * s.sd
