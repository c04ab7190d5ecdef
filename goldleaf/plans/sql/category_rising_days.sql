WITH t AS (SELECT category, ship_date, sum(CAST(quantity AS DOUBLE) * unit_price) AS total_sales FROM order_line WHERE ship_date IS NOT NULL GROUP BY category, ship_date),
p AS (SELECT *, lag(total_sales) OVER (PARTITION BY category ORDER BY ship_date) AS prev_sales FROM t)
SELECT category, ship_date, total_sales, prev_sales FROM p WHERE total_sales > prev_sales
