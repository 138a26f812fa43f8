SELECT *, max(pool_total) OVER earlier AS earlier_peak, coalesce(pool_total >= earlier_peak, true) AS kept
FROM (
    SELECT event_id, typeoperation, update_time, max(pool_total) AS pool_total
    FROM amount_ticks WHERE typeoperation IS NOT NULL AND update_time IS NOT NULL AND pool_total IS NOT NULL
    GROUP BY ALL)
WINDOW earlier AS (
    PARTITION BY event_id, typeoperation ORDER BY update_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
