SELECT count(*) AS count FROM rate_tick
