SELECT DISTINCT poll_id, event_id, feed, polled_at, landed_at, if(json_valid(payload), payload, NULL) AS document,
       make_timestamp(round_even(epoch_us(polled_at) / 1000000, 0)::BIGINT * 1000000) AS collected_at
FROM live_polls
