SELECT event_id, num_service, min(entity_id) AS entity_id
FROM roster_entries
WHERE num_service IS NOT NULL
GROUP BY ALL
HAVING bool_or(statut IS DISTINCT FROM 'NON_active_entry')
