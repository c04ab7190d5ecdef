SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price, o.customer_id, o.ingest_ts FROM order_line l JOIN order_raw o ON l.order_id = o.order_id
