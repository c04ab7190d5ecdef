SELECT CASE WHEN o.order_id IS NOT NULL OR o.ingest_ts IS NOT NULL THEN o.customer_id ELSE c.cust_id END AS customer_id, o.order_id, o.ingest_ts, c.name, c.location FROM order_raw o FULL JOIN (SELECT * FROM customer_dim WHERE current_flag) c ON o.customer_id = c.cust_id
