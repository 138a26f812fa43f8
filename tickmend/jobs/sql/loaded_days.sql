SELECT feed_day, count(DISTINCT num_session) AS n_sessions, count(DISTINCT (num_session, num_event)) AS n_events,
       count(*) AS n_rows, (feed_day - lag(feed_day) OVER (ORDER BY feed_day) - 1)::INT AS gap_days,
       min(feed_day) OVER () < DATE '2023-12-20' AS past_floor
FROM event_schedule GROUP BY feed_day
