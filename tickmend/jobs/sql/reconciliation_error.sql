-- uses: repaired_estimates, closed_estimates, pool_panels
WITH RECURSIVE remaining AS (
    SELECT pool, event_id, update_time, num_service, repaired, 0 AS pass FROM repaired_estimates
    UNION ALL
    SELECT pool, event_id, update_time, num_service, repaired, pass + 1
    FROM (
        SELECT *, coalesce(
            repaired < lag(repaired) OVER (PARTITION BY pool, event_id, num_service ORDER BY update_time),
            false) AS fell
        FROM remaining)
    QUALIFY bool_or(fell) OVER (PARTITION BY pool, event_id)
        AND NOT bool_or(fell) OVER (PARTITION BY pool, event_id, update_time)
), survivors AS (
    SELECT pool, event_id, min(n) AS n_survivors
    FROM (SELECT pool, event_id, pass, count(DISTINCT update_time) AS n FROM remaining GROUP BY ALL)
    GROUP BY ALL
), dropped AS (
    SELECT pool, event_id, count(DISTINCT update_time) FILTER (NOT kept) AS n_dropped FROM closed_estimates GROUP BY ALL
), compared AS (
    SELECT *, total - round_even(pool_total / 100, 0)::BIGINT AS d
    FROM repaired_estimates JOIN pool_panels USING (pool, event_id, update_time, num_service)
)
SELECT event_id, pool, max(total) AS max_total, last(d ORDER BY update_time, num_service) AS last_difference,
       avg(abs(d)) / nullif(avg(total), 0) AS error_ratio, any_value(n_dropped) AS dropped_snapshots,
       sum(lifts)::BIGINT AS corrections, count(DISTINCT update_time) - any_value(n_survivors) AS non_monotone,
       count(DISTINCT update_time) AS kept_snapshots
FROM compared JOIN survivors USING (pool, event_id) JOIN dropped USING (pool, event_id)
GROUP BY event_id, pool
