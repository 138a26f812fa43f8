-- uses: reconcile_pool_b, countdown_grid
WITH points AS (
    SELECT event_id, num_service, epoch(date_trunc('second', update_time)) AS t, arg_max(estimate, update_time) AS v
    FROM reconcile_pool_b GROUP BY ALL
), segments AS (
    SELECT *, (lead(v) OVER member - v) / (lead(t) OVER member - t) AS slope
    FROM points WINDOW member AS (PARTITION BY event_id, num_service ORDER BY t)
), wanted AS (
    SELECT *, epoch(grid_time) AS g, greatest(g - 1, first_t) AS probe
    FROM (SELECT event_id, num_service, min(t) AS first_t, max(t) AS last_t FROM points GROUP BY ALL)
    JOIN countdown_grid USING (event_id)
)
SELECT w.event_id, w.num_service, seconds_before,
       CASE WHEN g BETWEEN first_t AND last_t THEN v + slope * (g - 1 - t) END AS amount
FROM wanted w ASOF JOIN segments s ON w.event_id = s.event_id AND w.num_service = s.num_service AND w.probe >= s.t
