WITH parts AS (
    SELECT *,
           TRY_CAST(regexp_extract(margin_text, '(\d+(?:\.\d+)?)[\s\pZ]*L[\s\pZ]+(\d+)/(\d+)', ['n', 'a', 'b'])
               AS STRUCT(n DOUBLE, a DOUBLE, b DOUBLE)) AS mixed,
           TRY_CAST(regexp_extract(margin_text, '(\d+)/(\d+)[\s\pZ]*L', ['a', 'b'])
               AS STRUCT(a DOUBLE, b DOUBLE)) AS fraction,
           TRY_CAST(regexp_extract(margin_text, '(\d+(?:\.\d+)?)[\s\pZ]*L', 1) AS DOUBLE) AS lengths
    FROM roster_entries
), margins AS (
    SELECT *, CASE margin_text
        WHEN 'SHORT_HEAD' THEN 0.08 WHEN 'HEAD' THEN 0.1 WHEN 'NOSE' THEN 0.05 WHEN 'SHORT_NECK' THEN 0.15
        WHEN 'NECK' THEN 0.25 WHEN 'DEAD_HEAT' THEN 0 WHEN 'FAR' THEN 40
        ELSE CASE
            WHEN mixed.n IS NOT NULL THEN mixed.n + coalesce(mixed.a / nullif(mixed.b, 0), 0)
            WHEN fraction.a IS NOT NULL THEN fraction.a / nullif(fraction.b, 0)
            ELSE lengths END
        END AS margin
    FROM parts
)
SELECT entity_id, event_id, margin, if(margin IS NULL, NULL, sum(margin) OVER finish) AS cumulative_margin
FROM margins
WINDOW finish AS (PARTITION BY event_id ORDER BY if(result_order > 0, result_order, NULL) NULLS LAST, entity_id)
