WITH ticks AS (
    SELECT event_id, combinaison[1] AS first_member, combinaison[2] AS second_member,
           max(amount) OVER (PARTITION BY event_id, combinaison) AS peak_amount, update_time, collected_at, amount
    FROM amount_ticks
    WHERE typeoperation = 'couple_type_B' AND len(combinaison) = 2 AND list_count(combinaison) = 2
)
SELECT event_id,
       (dense_rank() OVER (PARTITION BY event_id ORDER BY peak_amount DESC, first_member, second_member))::INT
           AS pair_rank,
       first_member, second_member, peak_amount, update_time, collected_at, amount
FROM ticks WHERE peak_amount IS NOT NULL
QUALIFY pair_rank <= 8
