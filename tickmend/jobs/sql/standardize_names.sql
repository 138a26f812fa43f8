-- RE2 has no lookbehind, so a rule about stand-alone text consumes its neighbours and is applied twice.
WITH cells AS (
    SELECT entity_id, unnest(['operator', 'supervisor', 'owner', 'organization']) AS party_role,
           unnest([operator_name, supervisor_name, owner_name, organization_name]) AS raw
    FROM roster_entries
), steps AS (
    SELECT entity_id, party_role,
           replace(replace(upper(replace(coalesce(raw, ''), 'ß', 'SS')), '(', ' ('), ')', ') ') AS spaced,
           regexp_replace(spaced, '\([^\s\pZ]*[\s\pZ]', '', 'g') AS unbracketed,
           '(^|[^\pL\pN_])[A-Z]&[A-Z]($|[^\pL\pN_])' AS pair,
           regexp_replace(regexp_replace(unbracketed, pair, '\1\2', 'g'), pair, '\1\2', 'g') AS unpaired,
           '(^|[\s\pZ]|//)(?:MR|MRS|STABLE|LTD)($|[\s\pZ]|//)' AS title,
           regexp_replace(regexp_replace(unpaired, title, '\1\2', 'g'), title, '\1\2', 'g') AS untitled,
           '(^|[^\pL\pN_])\p{Nd}($|[^\pL\pN_])' AS digit,
           regexp_replace(regexp_replace(untitled, digit, '\1\2', 'g'), digit, '\1\2', 'g') AS uncounted,
           '(^|[^\pL\pN_])AND($|[^\pL\pN_])' AS conjunction,
           regexp_replace(regexp_replace(uncounted, conjunction, '\1,\2', 'g'), conjunction, '\1,\2', 'g') AS listed,
           regexp_extract_all(regexp_replace(listed, '[,/&]', '//', 'g'), '[A-Z]+|[0-9]+|//') AS words
    FROM cells
), joined AS (
    SELECT entity_id, party_role, array_to_string(list_filter(
        words, lambda word, i: NOT regexp_full_match(word, if(i = 1, '[0-9]+', '[0-9]'))), ' ') AS text
    FROM steps
)
SELECT entity_id, party_role, trim(regexp_replace(array_to_string(list_transform(
    string_split(regexp_replace(regexp_replace(coalesce(text, ''), '^ *//', ''), '(// *){1,2}$', ''), '//'),
    lambda piece: regexp_replace(trim(piece), '^(\S)\S* ', '\1 ')), ' // '), ' +', ' ', 'g')) AS clean_name
FROM joined
