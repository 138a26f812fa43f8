-- uses: party_slots
SELECT party_role, party_name, event_id, feed_day, start_time, bool_or(coalesce(result_order = 1, false)) AS won
FROM (
    SELECT entity_id, 'subject' AS party_role, subject_name AS party_name FROM roster_entries
    UNION ALL
    SELECT entity_id, party_role, clean_name FROM standardize_names WHERE party_role = 'operator'
    UNION ALL
    SELECT entity_id, party_role, party_name FROM party_slots WHERE party_role <> 'organization')
JOIN roster_entries USING (entity_id)
JOIN event_schedule USING (event_id)
WHERE party_name <> '' AND statut IS DISTINCT FROM 'NON_active_entry' AND start_time IS NOT NULL
GROUP BY ALL
