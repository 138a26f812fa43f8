WITH entries AS (
    SELECT *, statut IS DISTINCT FROM 'NON_active_entry' AS active,
           active AND isfinite(metric_a_return_rate) AND metric_a_return_rate > 0 AS rated
    FROM roster_entries
)
SELECT event_id, count(entity_id) AS n_declared, count(*) FILTER (active) AS n_active,
       count(*) FILTER (rated) AS n_rated, coalesce(sum(1 / metric_a_return_rate) FILTER (rated), 0) AS rate_quality
FROM event_schedule LEFT JOIN entries USING (event_id)
GROUP BY event_id
