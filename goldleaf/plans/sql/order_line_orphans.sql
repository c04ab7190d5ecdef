SELECT * FROM order_line l WHERE NOT EXISTS (SELECT 1 FROM order_raw o WHERE o.order_id = l.order_id)
