SELECT order_id, line_no, quantity, unit_price, CAST(quantity AS DOUBLE) * unit_price AS total_value,
  CASE WHEN CAST(quantity AS DOUBLE) * unit_price > 1000 THEN 'High' WHEN CAST(quantity AS DOUBLE) * unit_price >= 500 THEN 'Medium' ELSE 'Low' END AS value_tier,
  CASE WHEN quantity >= 3 THEN 'Bulk' ELSE 'Regular' END AS order_type FROM order_line
