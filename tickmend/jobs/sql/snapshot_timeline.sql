-- uses: pool_b_ticks
SELECT event_id, update_time, row_number() OVER series AS snapshot_no,
       bool_or(feed = 'amounts') AS in_amounts, bool_or(feed = 'rates') AS in_rates,
       epoch_us(update_time) - epoch_us(lag(update_time) OVER series) AS gap_us, min(collected_at) AS first_collected_at
FROM (
    SELECT event_id, update_time, collected_at, 'amounts' AS feed FROM pool_b_ticks
    UNION ALL
    SELECT event_id, update_time, collected_at, 'rates' FROM rate_ticks)
WHERE update_time IS NOT NULL
GROUP BY event_id, update_time
WINDOW series AS (PARTITION BY event_id ORDER BY update_time)
