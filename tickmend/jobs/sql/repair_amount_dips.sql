-- uses: combination_ticks
-- One row of `passes` is a whole series after that many passes.
WITH RECURSIVE passes AS (
    SELECT event_id, typeoperation, combination, 0 AS pass, list(update_time ORDER BY update_time) AS times,
           list(amount ORDER BY update_time) AS original, original AS once, original AS vals
    FROM (
        SELECT event_id, typeoperation, combination, update_time, max(amount) AS amount
        FROM combination_ticks GROUP BY ALL)
    GROUP BY event_id, typeoperation, combination
    UNION ALL
    SELECT event_id, typeoperation, combination, pass + 1, times, original, if(pass = 0, lifted, once), lifted
    FROM (
        SELECT *, list_transform(vals, lambda v, i:
            CASE WHEN i > 1 AND vals[i - 1] > v AND 20 * (vals[i - 1] - v) <= original[i] THEN vals[i - 1] ELSE v END
        ) AS lifted
        FROM passes)
    WHERE lifted <> vals
)
SELECT event_id, typeoperation, combination, unnest(times) AS update_time, unnest(original) AS amount,
       unnest(once) AS after_one_pass, unnest(vals) AS repaired
FROM (SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY event_id, typeoperation, combination))
