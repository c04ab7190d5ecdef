SELECT * FROM order_raw WHERE customer_id = 1000042
