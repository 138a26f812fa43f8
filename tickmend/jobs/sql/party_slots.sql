-- uses: standardize_names
SELECT entity_id, party_role, slot_no::INT AS slot_no, trim(piece) AS party_name
FROM (
    SELECT *, unnest(string_split(clean_name, '//')) AS piece,
           generate_subscripts(string_split(clean_name, '//'), 1) AS slot_no
    FROM standardize_names WHERE party_role <> 'operator')
WHERE slot_no <= 4 AND trim(piece) <> ''
