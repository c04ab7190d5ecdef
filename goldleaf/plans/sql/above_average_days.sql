WITH d AS (SELECT ship_date, sum(CAST(quantity AS DOUBLE) * unit_price) AS daily_total FROM order_line WHERE ship_date IS NOT NULL GROUP BY ship_date),
a AS (SELECT avg(daily_total) AS avg_daily_total FROM d)
SELECT d.ship_date, d.daily_total, a.avg_daily_total FROM d, a WHERE d.daily_total > a.avg_daily_total
