-- uses: combination_ticks
WITH RECURSIVE remaining AS (
    SELECT event_id, typeoperation, update_time, combinaison[1] AS member, max(amount) AS amount, 1 AS pass
    FROM combination_ticks WHERE len(combinaison) = 1 GROUP BY ALL
    UNION ALL
    SELECT event_id, typeoperation, update_time, member, amount, pass + 1
    FROM (
        SELECT *, coalesce(
            amount < lag(amount) OVER (PARTITION BY event_id, typeoperation, member ORDER BY update_time),
            false) AS fell
        FROM remaining)
    QUALIFY bool_or(fell) OVER (PARTITION BY event_id, typeoperation)
        AND NOT bool_or(fell) OVER (PARTITION BY event_id, typeoperation, update_time)
)
SELECT event_id, typeoperation, update_time, count(DISTINCT member) AS n_members,
       nullif(max(pass), max(max(pass)) OVER (PARTITION BY event_id, typeoperation)) AS removed_in_round
FROM remaining GROUP BY event_id, typeoperation, update_time
