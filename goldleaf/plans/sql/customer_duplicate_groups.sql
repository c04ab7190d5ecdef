WITH RECURSIVE held AS (
  SELECT cust_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM customer_snapshot
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
  UNION SELECT cust_id, 'site ' || replace(lower(website), '.com', '') FROM customer_snapshot
  WHERE contains(website, '.') AND replace(lower(website), '.com', '') <> ''),
link AS (SELECT DISTINCT a.cust_id AS a, b.cust_id AS b FROM held a JOIN held b ON a.key = b.key),
reach AS (
  SELECT DISTINCT cust_id AS a, cust_id AS b FROM customer_snapshot
  UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a)
SELECT a AS cust_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
