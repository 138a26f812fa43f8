-- uses: form_history
SELECT entity_id, p[1] AS m1, p[2] AS m2, p[3] AS m3, p[4] AS m4, p[5] AS m5, p[6] AS m6, p[7] AS m7, p[8] AS m8,
       p[9] AS m9, coalesce(len(p), 0)::INT AS n_results, list_avg(p) AS mean_place
FROM roster_entries
JOIN event_schedule USING (event_id)
LEFT JOIN (SELECT entity_id, category_code, list(place ORDER BY form_no) AS p FROM form_history GROUP BY ALL)
    USING (entity_id, category_code)
