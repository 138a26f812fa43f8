-- uses: pool_b_ticks
SELECT a.event_id, a.update_time, count(b.update_time) AS n_matches, min(b.update_time) AS earliest_time,
       first(b.update_time ORDER BY abs(epoch_us(b.update_time) - epoch_us(a.update_time)), b.update_time)
           AS nearest_time
FROM (
    SELECT DISTINCT event_id, update_time FROM amount_ticks
    WHERE typeoperation IN ('option_type_A', 'option_type_A_INTERNATIONAL') AND update_time IS NOT NULL) a
LEFT JOIN (SELECT DISTINCT event_id, update_time FROM pool_b_ticks) b
  ON a.event_id = b.event_id
 AND b.update_time BETWEEN a.update_time - INTERVAL 10 SECOND AND a.update_time + INTERVAL 10 SECOND
GROUP BY a.event_id, a.update_time
