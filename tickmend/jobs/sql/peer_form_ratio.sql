-- uses: form_history
WITH means AS (
    SELECT entity_id, event_id, subject_name, avg(place) AS mean_place
    FROM roster_entries JOIN event_schedule USING (event_id) LEFT JOIN form_history USING (entity_id)
    GROUP BY ALL
), compared AS (
    SELECT me.entity_id, me.event_id, me.mean_place,
           avg(other.mean_place) FILTER (other.subject_name IS DISTINCT FROM me.subject_name) AS peer_mean,
           first(other.mean_place ORDER BY other.entity_id) FILTER (other.subject_name = me.subject_name) AS own
    FROM means me LEFT JOIN means other ON me.event_id = other.event_id AND me.subject_name IS NOT NULL
    GROUP BY ALL
)
SELECT entity_id, event_id, mean_place, peer_mean, if(own = 0, 0, peer_mean / own) AS peer_ratio FROM compared
