SELECT r.timestamp, r.value, d.key, d.category FROM rate_tick r JOIN (VALUES (0, 'low'), (1, 'high')) d(key, category) ON r.value % 2 = d.key
