-- uses: stream_status_flags
SELECT poll_id, event_id, feed, polled_at, closed_at, coalesce(polled_at > closed_at, false) AS is_final
FROM distinct_polls
JOIN event_schedule USING (event_id)
LEFT JOIN (
    SELECT event_id, min(polled_at) AS closed_at FROM stream_status_flags WHERE available_flag IS NOT TRUE GROUP BY ALL
) USING (event_id)
WHERE feed IN ('amounts', 'rates', 'status') AND NOT online_only AND observation_type IS DISTINCT FROM 'LOCAL'
QUALIFY NOT is_final
     OR feed <> 'status' AND row_number() OVER (PARTITION BY event_id, feed, is_final ORDER BY polled_at, poll_id) = 1
