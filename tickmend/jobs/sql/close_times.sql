SELECT event_id, start_time, coalesce(max(polled_at) FILTER (available_flag), start_time) AS last_open_time,
       min(polled_at) FILTER (NOT available_flag) AS real_start, real_start IS NOT NULL AS is_closed,
       count(polled_at) AS n_flags
FROM event_schedule LEFT JOIN flag_polls USING (event_id)
GROUP BY event_id, start_time
