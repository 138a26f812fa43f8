SELECT event_id,
       coalesce(NOT online_only AND observation_type IN ('NATIONAL', 'INTERNATIONAL'), false) AS payout_due,
       coalesce(NOT online_only AND coalesce(observation_type, '') <> 'LOCAL'
                AND start_time - INTERVAL 300 SECOND > TIMESTAMP '2024-02-10 14:00:00', false) AS capture_due,
       if(operations[1] = 'option_type_B_INTERNATIONAL', operations[1], 'option_type_B') AS rate_feed
FROM event_schedule
