SELECT event_id, typeoperation, update_time, amount,
       if(amount > 0, amount // 100 * 100, amount) AS floored_amount,
       if(pool_total > 0, pool_total // 100 * 100, pool_total) AS floored_total
FROM amount_ticks
