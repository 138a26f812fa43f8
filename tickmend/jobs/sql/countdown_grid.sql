-- uses: close_times, countdown_labels
SELECT event_id, (row_number() OVER (PARTITION BY event_id ORDER BY seconds_before))::INT AS step_no, seconds_before,
       date_trunc('second', last_open_time) - to_seconds(seconds_before) AS grid_time
FROM (
    SELECT *, unnest((SELECT seconds FROM countdown_labels)) AS seconds_before
    FROM close_times WHERE last_open_time IS NOT NULL)
