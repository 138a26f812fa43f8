-- uses: pool_panels
WITH numbered AS (
    SELECT *, coalesce(share, implied_share) AS known,
           row_number() OVER (PARTITION BY event_id, num_service ORDER BY update_time) AS n
    FROM pool_panels WHERE pool = 'B'
), points AS (
    SELECT event_id, num_service, n, known FROM numbered WHERE known IS NOT NULL
), guessed AS (
    SELECT p.*, coalesce(p.known, l.known + (r.known - l.known) * (p.n - l.n) / (r.n - l.n), l.known, r.known) AS guess
    FROM numbered p
    ASOF LEFT JOIN points l ON p.event_id = l.event_id AND p.num_service = l.num_service AND p.n > l.n
    ASOF LEFT JOIN points r ON p.event_id = r.event_id AND p.num_service = r.num_service AND p.n < r.n
), sums AS (
    SELECT event_id, update_time, coalesce(sum(share), 0) AS s, coalesce(sum(guess), 0) AS i
    FROM guessed GROUP BY ALL HAVING count(amount) > 0
), estimated AS (
    SELECT event_id, update_time, num_service,
           guess * CASE WHEN round(i, 14) BETWEEN 0.99 AND 1.01 THEN i ELSE s / nullif(i, 0) END AS model_share,
           round_even(round(coalesce(share, model_share) * pool_total / 100, 6), 0)::BIGINT AS estimate
    FROM guessed JOIN sums USING (event_id, update_time)
), totals AS (
    SELECT event_id, update_time, coalesce(sum(estimate), 0) AS total FROM estimated GROUP BY ALL
)
SELECT estimated.*, total = max(total) OVER (PARTITION BY event_id ORDER BY update_time) AS kept
FROM estimated JOIN totals USING (event_id, update_time)
