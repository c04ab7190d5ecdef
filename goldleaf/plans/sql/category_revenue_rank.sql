WITH t AS (SELECT category, sum(CAST(quantity AS DOUBLE) * unit_price) AS total_sales FROM order_line GROUP BY category)
SELECT category, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS category_rank FROM t
