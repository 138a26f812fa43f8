-- uses: stream_status_flags
WITH spans AS (
    SELECT phase_no, offset_s::DOUBLE AS begins,
           lead(offset_s::DOUBLE, 1, 'infinity') OVER (ORDER BY offset_s, phase_no) AS ends,
           if(isfinite(repetition_s) AND repetition_s > 0, 1 / repetition_s, 0) AS pace
    FROM poll_phases),
closes AS (
    SELECT event_id, min(polled_at) AS closed_at FROM stream_status_flags WHERE available_flag IS NOT TRUE GROUP BY ALL),
marks AS (
    SELECT event_id, feed, polled_at, true AS is_poll FROM live_polls LEFT JOIN closes USING (event_id)
    WHERE feed IN ('amounts', 'rates') AND coalesce(polled_at <= closed_at, true)
    UNION ALL SELECT event_id, unnest(['amounts', 'rates']), closed_at, false FROM closes),
moments AS (
    SELECT event_id, feed, polled_at, (epoch_us(polled_at) - epoch_us(start_time)) / 1e6 AS moment,
           bool_or(is_poll) AS resumed
    FROM marks JOIN event_schedule USING (event_id) GROUP BY ALL),
silences AS (
    SELECT *, lag(polled_at) OVER polls AS silent_from, lag(moment) OVER polls AS since
    FROM moments WHERE moment >= (SELECT min(begins) FROM spans)
    WINDOW polls AS (PARTITION BY event_id, feed ORDER BY polled_at))
SELECT event_id, feed, silent_from, polled_at AS silent_until, resumed, max(phase_no) FILTER (moment < ends) AS phase_no,
       floor(round(sum((least(moment, ends) - greatest(since, begins)) * pace), 6) + 0.5)::BIGINT - 1 AS n_missed
FROM silences JOIN spans ON begins <= moment AND since < ends
GROUP BY ALL HAVING n_missed >= 1
