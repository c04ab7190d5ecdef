SELECT c.location, sum(CASE WHEN regexp_full_match(amount, '[0-9]+') THEN TRY_CAST(amount AS DOUBLE) END) AS revenue, count(*) AS order_rows, count(DISTINCT o.customer_id) AS customers FROM order_raw o JOIN (SELECT * FROM customer_dim WHERE current_flag) c ON o.customer_id = c.cust_id GROUP BY c.location
