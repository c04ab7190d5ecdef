SELECT department_id, count(*) AS headcount, avg(CASE WHEN regexp_full_match(regexp_replace(salary, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS avg_salary FROM staff_raw GROUP BY department_id
