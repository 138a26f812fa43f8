-- uses: peer_form_ratio, form_by_category, refresh_party_history, countdown_shares
WITH entrants AS (
    SELECT *, if(isfinite(metric_a_return_rate) AND metric_a_return_rate > 0, 1 / metric_a_return_rate, NULL) AS w
    FROM roster_entries
    JOIN event_schedule USING (event_id)
    JOIN (SELECT * FROM standardize_names WHERE party_role = 'operator') USING (entity_id)
    WHERE statut IS DISTINCT FROM 'NON_active_entry'
)
SELECT e.entity_id, e.event_id, feed_day, w / sum(w) OVER (PARTITION BY e.event_id) AS quoted_share,
       p.mean_place, peer_ratio, f.mean_place AS category_place,
       s.prior_events AS subject_events, s.prior_wins AS subject_wins,
       o.prior_events AS operator_events, o.prior_wins AS operator_wins,
       c.share AS closing_share, coalesce(result_order = 1, false) AS won
FROM entrants e
JOIN peer_form_ratio p ON p.entity_id = e.entity_id
JOIN form_by_category f ON f.entity_id = e.entity_id
LEFT JOIN refresh_party_history s
  ON s.party_role = 'subject' AND s.party_name = subject_name AND s.event_id = e.event_id
LEFT JOIN refresh_party_history o
  ON o.party_role = 'operator' AND o.party_name = clean_name AND o.event_id = e.event_id
LEFT JOIN countdown_shares c ON c.seconds_before = 30 AND c.event_id = e.event_id AND c.num_service = e.num_service
