SELECT CASE WHEN s < 50000 THEN 'Entry' WHEN s < 100000 THEN 'Mid' ELSE 'Senior' END AS level, count(*) AS employee_count
FROM (SELECT CASE WHEN regexp_full_match(regexp_replace(salary, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s FROM staff_raw) GROUP BY 1
