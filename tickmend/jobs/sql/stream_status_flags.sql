-- uses: distinct_polls
SELECT poll_id, event_id, polled_at, (document ->> '$.operations[0].available_flag')::BOOLEAN AS available_flag
FROM distinct_polls WHERE feed = 'status' AND json_array_length(document, '$.operations') > 0
