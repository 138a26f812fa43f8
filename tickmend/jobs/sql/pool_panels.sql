-- uses: clean_amount_ticks, implied_shares, active_members
WITH snapshots AS (
    SELECT event_id, pool, update_time FROM clean_amount_ticks
    UNION
    SELECT event_id, 'B', update_time FROM implied_shares
    WHERE event_id IN (SELECT event_id FROM clean_amount_ticks WHERE pool = 'B')
), totals AS (
    SELECT event_id, pool, update_time, arg_min(pool_total, num_service) AS first_total
    FROM clean_amount_ticks WHERE pool_total IS NOT NULL GROUP BY ALL
)
SELECT event_id, pool, update_time, num_service, amount, share,
       CASE WHEN pool = 'B' THEN implied_share END AS implied_share,
       coalesce(pool_total, first_total) AS pool_total
FROM snapshots
JOIN active_members USING (event_id)
LEFT JOIN clean_amount_ticks USING (event_id, pool, update_time, num_service)
LEFT JOIN implied_shares USING (event_id, update_time, num_service)
LEFT JOIN totals USING (event_id, pool, update_time)
