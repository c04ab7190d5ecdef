SELECT timestamp, value FROM rate_tick
