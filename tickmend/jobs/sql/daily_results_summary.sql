-- uses: pool_b_ticks
SELECT feed_day, count(*) AS n_events, count(*) FILTER (event_status = 'finish') AS n_finished,
       count(*) FILTER (event_status = 'finish' AND place = 1) AS favourite_wins,
       coalesce(sum(turnover), 0)::BIGINT AS b_turnover, coalesce(sum(n), 0)::BIGINT AS n_payouts,
       max(top_rate) AS top_payout_rate
FROM event_schedule
LEFT JOIN (
    SELECT event_id, first(result_order ORDER BY metric_a_return_rate, entity_id) AS place
    FROM roster_entries
    WHERE statut IS DISTINCT FROM 'NON_active_entry' AND isfinite(metric_a_return_rate) AND metric_a_return_rate > 0
    GROUP BY event_id) USING (event_id)
LEFT JOIN (SELECT event_id, max(pool_total) AS turnover FROM pool_b_ticks GROUP BY ALL) USING (event_id)
LEFT JOIN (
    SELECT event_id, count(*) AS n, max(payout_rate) FILTER (isfinite(payout_rate)) AS top_rate
    FROM payouts GROUP BY ALL) USING (event_id)
GROUP BY feed_day
