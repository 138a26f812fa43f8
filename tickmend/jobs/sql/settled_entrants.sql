-- uses: paying_rates
-- What a bet on each entrant of a decided event comes to. `backtest_picks` chooses among these.
SELECT event_id, feed_day, entity_id, result_order IS NOT DISTINCT FROM 1 AS won,
       if(event_id IN (SELECT event_id FROM paying_rates), coalesce(rate, 0) - 1, NULL) AS reward,
       quote IS NOT NULL AND row_number() OVER (PARTITION BY event_id ORDER BY quote, entity_id) = 1 AS is_favourite
FROM (
    SELECT *, if(isfinite(metric_a_return_rate) AND metric_a_return_rate > 0, metric_a_return_rate, NULL) AS quote
    FROM roster_entries WHERE statut IS DISTINCT FROM 'NON_active_entry')
JOIN event_schedule USING (event_id) LEFT JOIN paying_rates USING (event_id, num_service)
QUALIFY bool_or(won) OVER (PARTITION BY event_id)
