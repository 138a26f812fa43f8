-- uses: reconcile_events, event_quality_report
SELECT feed_day, count(*) AS n_events,
       count(*) FILTER (outcome = 'reconciled') AS n_reconciled, count(*) FILTER (outcome <> 'reconciled') AS n_skipped,
       coalesce(sum(b_dropped_snapshots + a_dropped_snapshots), 0)::BIGINT AS dropped_snapshots,
       coalesce(sum(b_kept_snapshots + a_kept_snapshots), 0)::BIGINT AS kept_snapshots,
       count(*) FILTER (n_closing = 0) AS n_without_closing, avg(b_error_ratio) AS mean_b_error,
       first(event_id ORDER BY b_dropped_snapshots + a_dropped_snapshots DESC, event_id)
           FILTER (n_closing IS NOT NULL) AS worst_event_id
FROM event_schedule LEFT JOIN reconcile_events USING (event_id) LEFT JOIN event_quality_report USING (event_id)
GROUP BY feed_day
