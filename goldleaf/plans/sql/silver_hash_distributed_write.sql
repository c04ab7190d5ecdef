SELECT *, lower(trim(region, ' ')) AS region_clean FROM order_raw
