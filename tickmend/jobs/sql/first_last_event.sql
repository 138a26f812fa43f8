SELECT feed_day, count(*) AS n_events,
       first(event_id ORDER BY start_time, event_id) AS first_event_id, min(start_time) AS first_start,
       first(event_id ORDER BY start_time DESC, event_id) AS last_event_id, max(start_time) AS last_start,
       last_start - INTERVAL 30 MINUTE AS load_until
FROM event_schedule WHERE NOT online_only AND start_time IS NOT NULL
GROUP BY feed_day
