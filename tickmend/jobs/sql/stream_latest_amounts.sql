-- uses: combination_ticks
SELECT event_id, typeoperation, combination, update_time, amount, pool_total, max(amount) OVER series AS peak_amount
FROM combination_ticks
WINDOW series AS (PARTITION BY event_id, typeoperation, combination)
QUALIFY row_number() OVER (series ORDER BY update_time DESC, pool_total DESC NULLS LAST, collected_at, amount DESC) = 1
