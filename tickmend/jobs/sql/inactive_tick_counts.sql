-- uses: clean_amount_ticks, active_members
WITH pairs AS (
    SELECT event_id, update_time, num_service FROM clean_amount_ticks WHERE pool = 'B'
    UNION
    SELECT event_id, update_time, num_service FROM rate_ticks WHERE update_time IS NOT NULL AND num_service IS NOT NULL
)
SELECT event_id, count(*) AS feed_rows, count(*) FILTER (entity_id IS NULL) AS inactive_rows,
       count(DISTINCT num_service) FILTER (entity_id IS NULL) AS inactive_members,
       count(DISTINCT num_service) FILTER (declared IS NULL) AS unknown_members
FROM pairs
LEFT JOIN active_members USING (event_id, num_service)
LEFT JOIN (SELECT DISTINCT event_id, num_service, true AS declared FROM roster_entries) USING (event_id, num_service)
WHERE event_id IN (SELECT event_id FROM clean_amount_ticks WHERE pool = 'B')
GROUP BY event_id
