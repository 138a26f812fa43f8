-- uses: pool_panels, impute_pool_b
WITH matched AS (
    SELECT a.event_id, a.update_time, a.num_service, a.share, a.pool_total,
           first(b.model_share ORDER BY b.update_time) AS known
    FROM pool_panels a
    LEFT JOIN (SELECT * FROM impute_pool_b WHERE kept) b
      ON a.event_id = b.event_id AND a.num_service = b.num_service
     AND b.update_time BETWEEN a.update_time - INTERVAL 10 SECOND AND a.update_time + INTERVAL 10 SECOND
    WHERE a.pool = 'A'
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, num_service ORDER BY update_time) AS n FROM matched
), points AS (
    SELECT event_id, num_service, n, known FROM numbered WHERE known IS NOT NULL
), borrowed AS (
    SELECT p.*,
           coalesce(p.known, l.known + (r.known - l.known) * (p.n - l.n) / (r.n - l.n), l.known, r.known)
               AS borrowed_share
    FROM numbered p
    ASOF LEFT JOIN points l ON p.event_id = l.event_id AND p.num_service = l.num_service AND p.n > l.n
    ASOF LEFT JOIN points r ON p.event_id = r.event_id AND p.num_service = r.num_service AND p.n < r.n
), sums AS (
    SELECT event_id, update_time, coalesce(sum(share), 0) AS s,
           nullif(sum(borrowed_share) FILTER (share IS NULL), 0) AS m
    FROM borrowed GROUP BY ALL
), estimated AS (
    SELECT event_id, update_time, num_service, borrowed_share,
           round_even(round(coalesce(share, (1 - s) * borrowed_share / m) * pool_total / 100, 6), 0)::BIGINT AS estimate
    FROM borrowed JOIN sums USING (event_id, update_time)
), totals AS (
    SELECT event_id, update_time, coalesce(sum(estimate), 0) AS total FROM estimated GROUP BY ALL
)
SELECT estimated.*, total = max(total) OVER (PARTITION BY event_id ORDER BY update_time) AS kept
FROM estimated JOIN totals USING (event_id, update_time)
