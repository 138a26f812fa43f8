SELECT feed_day, (row_number() OVER (ORDER BY feed_day DESC))::INT AS day_rank,
       strftime(feed_day, '%Y%m%d') AS storage_label, strftime(feed_day, '%d%m%Y') AS request_label,
       count(*) FILTER (feed_day > DATE '2023-12-20') OVER () < 10 AS floor_reached
FROM (
    SELECT unnest(generate_series(DATE '2023-12-20', DATE '2024-04-12', INTERVAL 1 DAY))::DATE AS feed_day
    EXCEPT
    SELECT feed_day FROM event_schedule)
QUALIFY day_rank <= 10
