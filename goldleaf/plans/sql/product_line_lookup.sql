SELECT * FROM order_line WHERE product_id = 500
