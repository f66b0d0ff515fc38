SELECT * FROM current_limits
