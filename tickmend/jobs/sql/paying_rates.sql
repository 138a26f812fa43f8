-- uses: load_combinations
SELECT event_id, num_service, max(payout_rate) AS rate
FROM payouts JOIN (
    SELECT payout_id, min(num_service) AS num_service FROM load_combinations GROUP BY ALL HAVING count(*) = 1
) USING (payout_id)
WHERE typeoperation IN ('option_type_B', 'option_type_B_INTERNATIONAL') AND isfinite(payout_rate) AND payout_rate > 0
GROUP BY ALL
