-- uses: closed_estimates, active_members
-- One row of `passes` is a member's whole series after that many passes.
WITH RECURSIVE passes AS (
    SELECT pool, event_id, num_service, 0 AS pass, list(update_time ORDER BY update_time) AS times,
           list(estimate ORDER BY update_time) AS original, original AS vals, list(0) AS lifts
    FROM closed_estimates WHERE kept GROUP BY pool, event_id, num_service
    UNION ALL
    SELECT pool, event_id, num_service, pass + 1, times, original, lifted,
           list_transform(lifts, lambda n, i: n + (pass > 0 AND lifted[i] IS DISTINCT FROM vals[i])::INT)
    FROM (
        SELECT *, list_transform(vals, lambda v, i:
            CASE WHEN i > 1 AND vals[i - 1] > v AND 20 * (vals[i - 1] - v) <= original[i] THEN vals[i - 1] ELSE v END
        ) AS lifted
        FROM passes)
    WHERE lifted IS DISTINCT FROM vals
), stable AS (
    SELECT pool, event_id, num_service, unnest(times) AS update_time, unnest(vals) AS repaired, unnest(lifts) AS lifts
    FROM (SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY pool, event_id, num_service))
)
SELECT *, coalesce(repaired, 0) AS estimate,
       (sum(coalesce(repaired, 0)) OVER (PARTITION BY pool, event_id, update_time))::BIGINT AS total
FROM stable JOIN active_members USING (event_id, num_service)
