SELECT * FROM order_raw
