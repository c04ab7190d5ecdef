SELECT o.order_id, o.customer_id, o.ingest_ts, s.snapshot_ts, s.location FROM order_raw o JOIN customer_snapshot s ON o.customer_id = s.cust_id
