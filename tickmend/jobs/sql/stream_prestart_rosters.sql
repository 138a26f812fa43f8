-- uses: distinct_polls
WITH chosen AS (
    SELECT event_id, poll_id, document -> '$.entitys[*]' AS members
    FROM distinct_polls JOIN event_schedule USING (event_id)
    WHERE feed = 'roster' AND landed_at <= start_time - INTERVAL 300 SECOND AND len(members) > 0
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT event_id, item_no::INT AS item_no, poll_id, (item ->> 'num_service')::INT AS num_service,
       item ->> 'statut' AS statut, item ->> 'subject' AS subject_name, item ->> 'operator' AS operator_name,
       (item ->> '$.metric_A.return_rate')::DOUBLE AS metric_a_return_rate
FROM (SELECT *, unnest(members) AS item, generate_subscripts(members, 1) AS item_no FROM chosen)
