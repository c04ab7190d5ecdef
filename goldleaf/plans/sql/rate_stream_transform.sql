SELECT value, value * 10 AS value_x10 FROM rate_tick
