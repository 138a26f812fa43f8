SELECT *, array_to_string(combinaison, '-') AS combination
FROM amount_ticks
WHERE typeoperation IS NOT NULL AND update_time IS NOT NULL AND amount IS NOT NULL
  AND len(combinaison) > 0 AND list_count(combinaison) = len(combinaison)
