SELECT employee_id, s AS salary_num, CASE WHEN s < 50000 THEN 'Entry Level' WHEN s BETWEEN 50000 AND 100000 THEN 'Mid Level' ELSE 'Senior Level' END AS role_level
FROM (SELECT employee_id, CASE WHEN regexp_full_match(regexp_replace(salary, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s FROM staff_raw)
