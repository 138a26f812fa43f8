-- uses: appearances
SELECT party_role, party_name, event_id, won,
       count(*) OVER earlier AS prior_events, count(*) FILTER (won) OVER earlier AS prior_wins
FROM appearances
WINDOW earlier AS (
    PARTITION BY party_role, party_name ORDER BY epoch_us(start_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
