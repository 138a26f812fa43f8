WITH usable AS (
    SELECT *, substr(typeoperation, 13, 1) AS pool, combinaison[1] AS num_service
    FROM amount_ticks
    WHERE regexp_full_match(typeoperation, 'option_type_[AB](_INTERNATIONAL)?')
      AND update_time IS NOT NULL AND len(combinaison) = 1 AND combinaison[1] IS NOT NULL
)
SELECT event_id, pool, update_time, num_service, amount, pool_total,
       amount / nullif(pool_total, 0) AS share, count(*) OVER cell AS n_ticks
FROM usable
WINDOW cell AS (PARTITION BY event_id, pool, update_time, num_service)
QUALIFY row_number() OVER (cell ORDER BY pool_total DESC NULLS LAST, collected_at, amount DESC NULLS LAST) = 1
