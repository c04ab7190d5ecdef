SELECT o.order_id, o.customer_id, o.ingest_ts, c.name, c.location, c.cust_id IS NULL AS is_orphan FROM order_raw o LEFT JOIN (SELECT * FROM customer_dim WHERE current_flag) c ON o.customer_id = c.cust_id
