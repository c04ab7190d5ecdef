SELECT lower(trim(region, ' ')) AS region_clean, count(*) AS row_count FROM order_raw GROUP BY 1
