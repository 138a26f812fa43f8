-- uses: distinct_polls
SELECT event_id, feed, phase_no, count(*) AS n_polls, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
       repetition_s
FROM (
    SELECT * FROM distinct_polls
    JOIN event_schedule USING (event_id)
    JOIN poll_phases ON polled_at >= start_time + to_seconds(offset_s)
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY offset_s DESC, phase_no DESC) = 1)
GROUP BY ALL
