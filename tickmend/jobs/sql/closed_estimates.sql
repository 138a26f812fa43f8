-- uses: impute_pool_b, impute_pool_a, close_times
SELECT * FROM (
    SELECT 'B' AS pool, event_id, update_time, num_service, estimate, kept FROM impute_pool_b
    UNION ALL
    SELECT 'A', event_id, update_time, num_service, estimate, kept FROM impute_pool_a
)
WHERE event_id IN (SELECT event_id FROM close_times WHERE is_closed)
