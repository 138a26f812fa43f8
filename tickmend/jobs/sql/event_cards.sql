SELECT event_id, feed_day, 'Z' || num_session || 'F' || num_event AS event_name,
       strftime(start_time + to_milliseconds(3600000 - offset_ms), '%Y-%m-%d %H:%M:%S') AS start_text,
       online_only, observation_type, operations[1] AS typeoperation, n_active
FROM event_schedule
LEFT JOIN (
    SELECT event_id, count(*) FILTER (statut IS DISTINCT FROM 'NON_active_entry') AS n_active
    FROM roster_entries GROUP BY ALL) USING (event_id)
