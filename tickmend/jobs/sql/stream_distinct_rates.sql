SELECT DISTINCT event_id, num_service, update_time, return_rate, pool_total FROM rate_ticks
