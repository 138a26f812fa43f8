-- uses: appearances
WITH counted AS (
    SELECT party_name AS subject_name, event_id,
           if(recent, count(*) FILTER (recent) OVER earlier, NULL) AS old_events,
           if(recent, count(*) FILTER (recent AND won) OVER earlier, NULL) AS old_wins,
           count(*) OVER earlier AS prior_events, count(*) FILTER (won) OVER earlier AS prior_wins
    FROM (SELECT *, feed_day >= DATE '2024-02-01' AS recent FROM appearances WHERE party_role = 'subject')
    WINDOW earlier AS (
        PARTITION BY party_name ORDER BY epoch_us(start_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT subject_name, event_id,
       CASE WHEN old_events IS NULL THEN 'insert' WHEN old_events = prior_events THEN 'same' ELSE 'update' END
           AS change_kind,
       old_events, old_wins, prior_events, prior_wins
FROM counted
