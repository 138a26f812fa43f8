WITH numbers AS (
    SELECT DISTINCT payout_id, event_id, typeoperation,
           CASE WHEN text = 'NP' THEN 99 WHEN regexp_full_match(text, ' *[0-9]{1,9} *') THEN TRY_CAST(text AS INT)
                ELSE 98 END AS num_service
    FROM (SELECT *, unnest(combinaison) AS text FROM payouts)
)
SELECT payout_id, (row_number() OVER (PARTITION BY payout_id ORDER BY num_service))::INT AS combination_position,
       event_id, typeoperation, num_service, if(num_service IN (98, 99), NULL, entity_id) AS entity_id
FROM numbers
LEFT JOIN (SELECT event_id, num_service, min(entity_id) AS entity_id FROM roster_entries GROUP BY ALL)
    USING (event_id, num_service)
