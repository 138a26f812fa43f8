-- uses: log_entries
SELECT log_stage, time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start, count(*) AS n_lines,
       count(*) FILTER (level = 'ERROR') AS n_errors, count(*) FILTER (level = 'CRITICAL') AS n_critical
FROM log_entries WHERE level IS NOT NULL
GROUP BY ALL HAVING n_errors >= 3 OR n_critical >= 1
