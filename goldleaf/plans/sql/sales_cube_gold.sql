WITH o AS (
  SELECT order_id, customer_id, ingest_ts, lower(trim(region, ' ')) AS region_clean,
         CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM order_raw),
latest AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC, day DESC NULLS LAST,
    region_clean DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
sales AS (
  SELECT strftime(day, '%Y-%m') AS m, region_clean AS r, lower(trim(category, ' ')) AS c,
         l.order_id, customer_id, quantity, unit_price
  FROM (SELECT DISTINCT * FROM order_line) l LEFT JOIN latest ON l.order_id = latest.order_id)
SELECT CASE WHEN grouping(m) = 1 THEN 'ALL' ELSE m END AS order_month,
       CASE WHEN grouping(r) = 1 THEN 'ALL' ELSE r END AS region_clean,
       CASE WHEN grouping(c) = 1 THEN 'ALL' ELSE c END AS category_clean,
       sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY CUBE (m, r, c)
