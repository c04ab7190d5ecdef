WITH o AS (
  SELECT order_id, customer_id, ingest_ts, nullif(lower(trim(region, ' ')), '') AS region,
         CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS DATE) END AS day
  FROM order_raw),
shipped AS (SELECT order_id, min(ship_date) AS day FROM order_line GROUP BY 1),
dated AS (
  SELECT o.order_id, min(o.day) AS known, least(min(CAST(o.ingest_ts AS DATE)), min(s.day)) AS near
  FROM o LEFT JOIN shipped s USING (order_id) GROUP BY 1),
usual AS (
  SELECT customer_id, region FROM o WHERE customer_id IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, region) = 1)
SELECT o.order_id, o.customer_id, o.ingest_ts, coalesce(o.day, d.known, d.near) AS order_date_filled,
       CASE WHEN o.day IS NOT NULL THEN 'given' WHEN d.known IS NOT NULL THEN 'order' ELSE 'estimate' END AS date_source,
       coalesce(o.region, u.region) AS region_filled,
       CASE WHEN o.region IS NOT NULL THEN 'given' WHEN u.region IS NOT NULL THEN 'customer' END AS region_source
FROM o JOIN dated d USING (order_id) LEFT JOIN usual u ON u.customer_id = o.customer_id
