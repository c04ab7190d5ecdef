SELECT product_id, count(unit_price) AS prices, quantile_cont(unit_price, 0.25) AS lower_price,
       quantile_cont(unit_price, 0.5) AS median_price, quantile_cont(unit_price, 0.75) AS upper_price
FROM order_line GROUP BY product_id
