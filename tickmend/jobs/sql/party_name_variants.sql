-- uses: standardize_names
WITH spelled AS (
    SELECT party_role, clean_name, event_id, CASE party_role
        WHEN 'operator' THEN operator_name WHEN 'supervisor' THEN supervisor_name
        WHEN 'owner' THEN owner_name ELSE organization_name END AS raw
    FROM standardize_names JOIN roster_entries USING (entity_id) WHERE clean_name <> ''
)
SELECT party_role, clean_name, count(*) AS n_entries, count(DISTINCT event_id) AS n_events,
       count(DISTINCT raw) AS n_spellings, first(raw ORDER BY n DESC, raw) AS top_spelling, max(n) AS top_entries
FROM (SELECT *, count(*) OVER (PARTITION BY party_role, raw) AS n FROM spelled)
GROUP BY party_role, clean_name
