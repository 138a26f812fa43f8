-- uses: distinct_polls
SELECT poll_id, item_no::INT AS item_no, event_id, (document ->> 'numerosession')::BIGINT AS num_session,
       (document ->> 'numeroCourse')::INT AS num_event, document ->> 'typeoperation' AS typeoperation,
       (item ->> 'num_service')::INT AS num_service, (item ->> 'return_rate')::DOUBLE AS return_rate,
       (document ->> 'totaltransaction_value')::BIGINT AS pool_total,
       (document ->> 'dateMajDirect')::BIGINT AS update_epoch_ms, collected_at
FROM (
    SELECT *, unnest(document -> '$.return_ratesentity[*]') AS item,
           generate_subscripts(document -> '$.return_ratesentity[*]', 1) AS item_no
    FROM distinct_polls WHERE feed = 'rates')
