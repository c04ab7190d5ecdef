WITH t AS (SELECT category, sum(CAST(quantity AS DOUBLE) * unit_price) AS total_sales FROM order_line GROUP BY category)
SELECT t.category, t.total_sales, c.cost_basis,
       CASE WHEN c.cost_basis = 0 THEN NULL ELSE (t.total_sales - CAST(c.cost_basis AS DOUBLE)) / CAST(c.cost_basis AS DOUBLE) * 100 END AS margin_percent
FROM t JOIN category_cost c ON t.category = c.category
