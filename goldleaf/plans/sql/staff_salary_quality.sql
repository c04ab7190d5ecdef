WITH s AS (
  SELECT salary, department_id,
         regexp_replace(salary, '^\s+|\s+$', '', 'g') AS t
  FROM staff_raw),
n AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t AS DOUBLE) END AS num
  FROM s),
b AS (
  SELECT *,
         CASE WHEN num < 50000 THEN 'Entry' WHEN num < 100000 THEN 'Mid' ELSE 'Senior' END AS half_open,
         CASE WHEN num < 50000 THEN 'Entry Level' WHEN num BETWEEN 50000 AND 100000 THEN 'Mid Level' ELSE 'Senior Level' END AS inclusive
  FROM n)
SELECT 'missing_salary' AS check_name, count(*) FILTER (WHERE salary IS NULL OR t = '') AS violations FROM b
UNION ALL SELECT 'unparseable_salary', count(*) FILTER (WHERE t <> '' AND num IS NULL) FROM b
UNION ALL SELECT 'band_disagreement', count(*) FILTER (WHERE half_open || ' Level' <> inclusive) FROM b
UNION ALL SELECT 'unknown_department', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM department d WHERE d.department_id = b.department_id)) FROM b
