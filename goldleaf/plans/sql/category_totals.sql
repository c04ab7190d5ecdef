SELECT category, sum(CAST(quantity AS DOUBLE) * unit_price) AS total_sales, sum(quantity) AS total_quantity FROM order_line GROUP BY category
