-- uses: reconcile_pool_b
SELECT event_id, num_service, real_start, update_time, estimate, final_share,
       count(DISTINCT update_time) OVER (PARTITION BY event_id) AS n_snapshots
FROM reconcile_pool_b JOIN close_times USING (event_id)
QUALIFY update_time = max(update_time) OVER (PARTITION BY event_id)
