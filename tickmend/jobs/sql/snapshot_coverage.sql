-- uses: snapshot_timeline, close_times
SELECT event_id, count(update_time) AS n_times,
       count(*) FILTER (in_amounts) AS n_b_times, count(*) FILTER (in_rates) AS n_rate_times,
       count(*) FILTER (s >= -10800 AND s < -1800) AS n_early, count(*) FILTER (s >= -1800 AND s < -900) AS n_middle,
       count(*) FILTER (s >= -900 AND s < -60) AS n_late, count(*) FILTER (s >= -60 AND s < 720) AS n_closing
FROM (
    SELECT *, (epoch_us(update_time) - epoch_us(last_open_time)) / 1000000 AS s
    FROM close_times LEFT JOIN snapshot_timeline USING (event_id))
GROUP BY event_id
