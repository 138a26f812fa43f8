-- uses: pool_b_ticks, reconcile_events
-- `integrate_captured_days`, over tables that hold the rows of all sources with their `origin` and events' `event_ref`.
WITH readings AS (
    SELECT event_id, origin, 'amounts' AS feed,
           nullif(regexp_extract(typeoperation, '^option_type_([AB])(_INTERNATIONAL)?$', 1), '') AS pool
    FROM amount_ticks
    UNION ALL BY NAME SELECT event_id, origin, 'rates' AS feed, 'rates' AS pool FROM rate_ticks
    UNION ALL BY NAME SELECT *, 'flags' AS feed FROM flag_polls
), complete_days AS (
    SELECT feed_day FROM event_schedule JOIN readings USING (event_id) GROUP BY ALL HAVING count(DISTINCT pool) = 3
), counted AS (
    SELECT event_id, event_ref, feed_day, event_schedule.origin,
           count(*) FILTER (feed = 'amounts') AS n_amounts, count(*) FILTER (feed = 'rates') AS n_rates,
           count(*) FILTER (feed = 'flags') AS n_flags, count(*) FILTER (readings.origin = 'captured') AS n_captured,
           min(polled_at) FILTER (NOT available_flag) AS real_start
    FROM event_schedule LEFT JOIN readings USING (event_id) GROUP BY ALL
)
SELECT counted.* EXCLUDE (event_id), reconcile_events.* EXCLUDE (event_id)
FROM counted LEFT JOIN complete_days ON complete_days.feed_day = counted.feed_day
LEFT JOIN reconcile_events ON reconcile_events.event_id = counted.event_id AND complete_days.feed_day IS NOT NULL
