WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_line),
total AS (SELECT count(DISTINCT order_id) AS orders FROM baskets),
held AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * total.orders / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b CROSS JOIN total
WHERE orders_together >= 2 AND orders_together * 100000 >= total.orders
