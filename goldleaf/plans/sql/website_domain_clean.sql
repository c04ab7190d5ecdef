SELECT cust_id, snapshot_ts, website, replace(lower(website), '.com', '') AS domain_clean FROM customer_snapshot WHERE contains(website, '.')
