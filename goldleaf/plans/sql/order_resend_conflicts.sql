SELECT order_id, count(*) AS versions,
       count(DISTINCT coalesce(amount, chr(0))) AS amounts,
       count(DISTINCT coalesce(status, chr(0))) AS statuses
FROM (SELECT DISTINCT order_id, amount, status FROM order_raw)
GROUP BY order_id HAVING count(*) > 1
