SELECT s.employee_id, s.name, d.department_name FROM staff_raw s JOIN department d ON s.department_id = d.department_id
