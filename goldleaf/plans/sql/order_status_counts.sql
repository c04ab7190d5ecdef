SELECT upper(status) AS status_clean, count(*) AS order_count FROM order_raw GROUP BY 1
