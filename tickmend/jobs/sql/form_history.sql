WITH cut AS (
    SELECT entity_id, form_text, list_filter(
        regexp_extract_all(form_text, '\((\d+)\)', 1),
        lambda y: y::DOUBLE + if(y::DOUBLE < 50, 2000, 1900) < year(feed_day - 360))[1] AS stale
    FROM roster_entries JOIN event_schedule USING (event_id)
), capped AS (
    SELECT entity_id, array_to_string(list_transform(
        regexp_extract_all(if(stale IS NULL, form_text, split_part(form_text, '(' || stale || ')', 1)), '\d+|\D+'),
        lambda run: CASE WHEN run = '0' THEN '8' WHEN regexp_full_match(run, '[7-9]|[1-9]\d+') THEN '7' ELSE run END
    ), '') AS text
    FROM cut
), tokens AS (
    SELECT entity_id, regexp_extract_all(
        regexp_replace(translate(text, 'DTAJ', '9999'), '\([^)]*\)', '', 'g'), '\d+[itpjax]')[:9] AS found
    FROM capped
)
SELECT entity_id, form_no::INT AS form_no, TRY_CAST(token[:-2] AS INT) AS place,
       strpos('itpjax', token[-1])::INT AS category_code
FROM (SELECT entity_id, unnest(found) AS token, generate_subscripts(found, 1) AS form_no FROM tokens)
