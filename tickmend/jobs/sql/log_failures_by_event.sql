-- uses: log_entries
WITH named AS (
    SELECT *, TRY_CAST(regexp_extract(line_text, 'Z(\d+)[_/]?F(\d+)', 1) AS BIGINT) AS num_session,
           TRY_CAST(regexp_extract(line_text, 'Z(\d+)[_/]?F(\d+)', 2) AS INT) AS num_event
    FROM log_entries WHERE level IN ('WARNING', 'ERROR', 'CRITICAL') AND regexp_matches(line_text, 'Z\d+[_/]?F\d+')
)
SELECT log_day, num_session, num_event, event_id,
       count(*) FILTER (level = 'WARNING') AS n_warnings, count(*) FILTER (level <> 'WARNING') AS n_errors,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM named
LEFT JOIN (
    SELECT feed_day AS log_day, num_session, num_event, min(event_id) AS event_id FROM event_schedule GROUP BY ALL
) USING (log_day, num_session, num_event)
GROUP BY ALL
