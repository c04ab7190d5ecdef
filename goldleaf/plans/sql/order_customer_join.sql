SELECT o.order_id, o.customer_id, o.amount, o.ingest_ts, c.name, c.location FROM order_raw o JOIN (SELECT * FROM customer_dim WHERE current_flag) c ON o.customer_id = c.cust_id
