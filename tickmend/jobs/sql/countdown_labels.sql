WITH RECURSIVE points(n, t) AS (
    SELECT 1, 30::DOUBLE
    UNION ALL
    SELECT n + 1, t + (140 * t / 10500 + 10) FROM points WHERE n < 300
)
SELECT list(DISTINCT floor(t)::INT ORDER BY floor(t)::INT) AS seconds FROM points WHERE t < 10500
