-- uses: reconciliation_error, reconcile_pool_b, close_times, roster_quality, snapshot_coverage, inactive_tick_counts
SELECT event_id, typeoperation, start_time, real_start, last_open_time, first_b_time,
       n_declared, n_active, rate_quality, n_flags, n_times, n_b_times, n_rate_times,
       n_early, n_middle, n_late, n_closing, inactive_rows, inactive_members,
       b.max_total AS b_max_total, b.last_difference AS b_last_difference, b.error_ratio AS b_error_ratio,
       b.dropped_snapshots AS b_dropped_snapshots, b.corrections AS b_corrections,
       b.non_monotone AS b_non_monotone, b.kept_snapshots AS b_kept_snapshots,
       a.max_total AS a_max_total, a.last_difference AS a_last_difference, a.error_ratio AS a_error_ratio,
       a.dropped_snapshots AS a_dropped_snapshots, a.corrections AS a_corrections,
       a.non_monotone AS a_non_monotone, a.kept_snapshots AS a_kept_snapshots
FROM (SELECT * FROM reconciliation_error WHERE pool = 'B') b
JOIN (SELECT * FROM reconciliation_error WHERE pool = 'A') a USING (event_id)
JOIN (SELECT event_id, min(update_time) AS first_b_time FROM reconcile_pool_b GROUP BY ALL) USING (event_id)
JOIN (
    SELECT event_id, first(typeoperation ORDER BY collected_at, typeoperation) AS typeoperation
    FROM pool_b_ticks GROUP BY event_id) USING (event_id)
JOIN close_times USING (event_id)
JOIN roster_quality USING (event_id)
JOIN snapshot_coverage USING (event_id)
JOIN inactive_tick_counts USING (event_id)
