SELECT table_name, check_name, count(*) AS n_rows, count(*) FILTER (is_broken) AS n_broken,
       min(event_id) FILTER (is_broken) AS first_event_id
FROM (
    SELECT 'event_schedule' AS table_name, event_id, MAP {
        'one_id_per_event': row_number() OVER (
            PARTITION BY feed_day, num_session, num_event ORDER BY event_id DESC) > 1,
        'has_start': start_time IS NULL} AS faults
    FROM event_schedule
    UNION ALL
    SELECT 'roster_entries', event_id, MAP {
        'known_event': event_id NOT IN (SELECT event_id FROM event_schedule),
        'has_number': num_service IS NULL,
        'listed_once': num_service IS NOT NULL AND row_number() OVER (PARTITION BY event_id, num_service) > 1}
    FROM roster_entries
    UNION ALL
    SELECT 'payouts', event_id, MAP {
        'known_event': event_id NOT IN (SELECT event_id FROM event_schedule),
        'positive_rate': payout_rate <= 0 OR NOT isfinite(payout_rate)}
    FROM payouts
    UNION ALL
    SELECT 'amount_ticks', event_id, MAP {
        'known_event': event_id NOT IN (SELECT event_id FROM event_schedule),
        'known_member': len(combinaison) = 1 AND combinaison[1] != 99 AND NOT EXISTS (
            FROM roster_entries entry WHERE entry.event_id = tick.event_id AND entry.num_service = combinaison[1]),
        'within_total': amount > pool_total}
    FROM amount_ticks tick
    UNION ALL
    SELECT 'rate_ticks', event_id, MAP {
        'known_event': event_id NOT IN (SELECT event_id FROM event_schedule),
        'known_member': num_service IS NOT NULL AND NOT EXISTS (
            FROM roster_entries entry WHERE entry.event_id = tick.event_id AND entry.num_service = tick.num_service),
        'positive_rate': return_rate <= 0 OR NOT isfinite(return_rate)}
    FROM rate_ticks tick
    UNION ALL
    SELECT 'flag_polls', event_id, MAP {'known_event': event_id NOT IN (SELECT event_id FROM event_schedule)}
    FROM flag_polls
    UNION ALL
    SELECT 'dimension_rows', NULL, MAP {
        'one_id_per_value': natural_key IS NOT NULL AND row_number() OVER (PARTITION BY dim_name, natural_key) > 1}
    FROM dimension_rows),
    LATERAL (SELECT unnest(map_keys(faults)) AS check_name, unnest(map_values(faults)) AS is_broken)
GROUP BY ALL
