-- uses: distinct_polls
WITH pools AS (
    SELECT *, unnest(document -> '$.pools[*]') AS pool, generate_subscripts(document -> '$.pools[*]', 1) AS pool_no
    FROM distinct_polls WHERE feed = 'amounts'
), items AS (
    SELECT poll_id, pool_no, unnest(pool -> '$.listeCombinaisons[*]') AS item,
           generate_subscripts(pool -> '$.listeCombinaisons[*]', 1) AS item_no
    FROM pools
)
SELECT poll_id, pool_no::INT AS pool_no, coalesce(item_no, 0)::INT AS item_no, event_id,
       pool ->> 'typeoperation' AS typeoperation,
       epoch_ms((pool ->> 'updateTime')::BIGINT + (pool ->> 'updateTimeOffset')::BIGINT) AS update_time, collected_at,
       array_to_string(list_filter((item ->> 'combinaison')::JSON::VARCHAR[], lambda text: text IS NOT NULL), '-')
           AS combination,
       (item ->> 'totaltransaction_value')::BIGINT AS amount, (pool ->> 'totaltransaction_value')::BIGINT AS pool_total
FROM pools LEFT JOIN items USING (poll_id, pool_no)
