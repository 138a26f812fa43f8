WITH ids AS (
    SELECT dim_name, natural_key, min(dim_id) AS id FROM dimension_rows GROUP BY ALL
), events AS (
    SELECT *, min(event_id) OVER (PARTITION BY feed_day, num_session, num_event) AS first_event_id FROM event_schedule
)
SELECT entity_id, s.id AS subject_id, d.id AS distance_id, l.id AS location_id, first_event_id,
       (4 - list_count([s.id, d.id, l.id, first_event_id]))::INT AS n_unresolved
FROM roster_entries
LEFT JOIN events USING (event_id)
LEFT JOIN ids s ON s.dim_name = 'subject' AND s.natural_key = subject_name
LEFT JOIN ids d ON d.dim_name = 'distance' AND d.natural_key = margin_text
LEFT JOIN ids l ON l.dim_name = 'location' AND l.natural_key = location_name
