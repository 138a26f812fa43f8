-- uses: active_members
WITH best AS (
    SELECT event_id, update_time, num_service, CASE WHEN isfinite(return_rate) THEN return_rate END AS rate
    FROM rate_ticks
    WHERE update_time IS NOT NULL AND num_service IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, update_time, num_service
        ORDER BY pool_total DESC NULLS LAST, collected_at, rate DESC NULLS LAST) = 1
), weighted AS (
    SELECT best.*, entity_id IS NOT NULL AS is_active, CASE WHEN is_active AND rate > 0 THEN 1 / rate END AS weight
    FROM best LEFT JOIN active_members USING (event_id, num_service)
)
SELECT event_id, update_time, num_service, rate AS return_rate, is_active,
       weight / sum(weight) OVER (PARTITION BY event_id, update_time) AS implied_share
FROM weighted
