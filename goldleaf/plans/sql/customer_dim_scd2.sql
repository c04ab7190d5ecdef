WITH src AS (SELECT cust_id, name, location FROM (
  SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY snapshot_ts DESC, location DESC NULLS LAST, name DESC NULLS LAST) AS rn
  FROM customer_snapshot) WHERE rn = 1)
SELECT d.cust_id, d.name, d.location, d.start_ts,
       CASE WHEN chg THEN TIMESTAMP '2025-07-01 00:00:00' ELSE d.end_ts END AS end_ts,
       CASE WHEN chg THEN false ELSE d.current_flag END AS current_flag
FROM (SELECT d.*, coalesce(d.current_flag AND s.cust_id IS NOT NULL AND d.location IS NOT NULL
                            AND s.location IS NOT NULL AND d.location <> s.location, false) AS chg
      FROM customer_dim d LEFT JOIN src s ON d.cust_id = s.cust_id) d
UNION ALL
  SELECT s.cust_id, s.name, s.location, TIMESTAMP '2025-07-01 00:00:00' AS start_ts, CAST(NULL AS TIMESTAMP) AS end_ts, true AS current_flag
  FROM src s WHERE NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.current_flag AND d.cust_id = s.cust_id)
  UNION ALL
  SELECT s.cust_id, s.name, s.location, TIMESTAMP '2025-07-01 00:00:00', CAST(NULL AS TIMESTAMP), true
  FROM src s WHERE EXISTS (SELECT 1 FROM customer_dim d WHERE d.current_flag AND d.cust_id = s.cust_id
                           AND d.location IS NOT NULL AND s.location IS NOT NULL AND d.location <> s.location)
