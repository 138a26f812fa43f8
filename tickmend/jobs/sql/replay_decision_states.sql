-- uses: active_members, countdown_labels, pool_b_ticks, paying_rates
WITH steps AS (
    SELECT event_id, num_service, start_time, unnest((SELECT seconds FROM countdown_labels)) AS seconds_before
    FROM event_schedule JOIN active_members USING (event_id)
), known AS (
    SELECT event_id, num_service, seconds_before, update_time, amount
    FROM steps JOIN (SELECT *, combinaison[1] AS num_service FROM pool_b_ticks) USING (event_id, num_service)
    WHERE len(combinaison) = 1 AND amount IS NOT NULL
      AND update_time <= start_time - to_seconds(seconds_before)
      AND collected_at <= start_time - to_seconds(seconds_before)
    QUALIFY row_number() OVER (
        PARTITION BY event_id, num_service, seconds_before
        ORDER BY update_time DESC, pool_total DESC NULLS LAST, collected_at, amount DESC) = 1
)
SELECT known.*, amount / nullif(sum(amount) OVER (PARTITION BY event_id, seconds_before), 0) AS known_share,
       if(event_id IN (SELECT event_id FROM paying_rates), coalesce(rate, 0) - 1, NULL) AS reward
FROM known LEFT JOIN paying_rates USING (event_id, num_service)
