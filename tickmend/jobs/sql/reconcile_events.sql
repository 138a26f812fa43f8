-- uses: repaired_estimates, close_times, pool_b_ticks
WITH series AS (
    SELECT event_id, pool, count(*) AS n_rows, arg_max(total, update_time) AS final_total
    FROM repaired_estimates GROUP BY ALL
)
SELECT event_id,
       CASE WHEN n_flags IS NULL THEN 'unknown_event' WHEN n_flags = 0 THEN 'no_flags'
            WHEN NOT is_closed THEN 'never_closed' WHEN b.n_rows IS NULL THEN 'no_pool_b'
            WHEN a.n_rows IS NULL THEN 'no_pool_a' ELSE 'reconciled' END AS outcome,
       if(outcome = 'reconciled', b.n_rows, 0) AS b_rows, if(outcome = 'reconciled', a.n_rows, 0) AS a_rows,
       if(outcome = 'reconciled', b.final_total, NULL) AS b_final_total,
       if(outcome = 'reconciled', a.final_total, NULL) AS a_final_total
FROM (SELECT DISTINCT event_id FROM pool_b_ticks)
LEFT JOIN close_times USING (event_id)
LEFT JOIN (SELECT * FROM series WHERE pool = 'B') b USING (event_id)
LEFT JOIN (SELECT * FROM series WHERE pool = 'A') a USING (event_id)
