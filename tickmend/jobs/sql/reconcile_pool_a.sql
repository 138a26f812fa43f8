-- uses: repaired_estimates
SELECT event_id, update_time, num_service, entity_id, estimate, coalesce(estimate / nullif(total, 0), 0) AS final_share
FROM repaired_estimates WHERE pool = 'A'
