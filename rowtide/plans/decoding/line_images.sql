-- One row per needed image of a well-formed line.
-- uses: well_formed_lines
SELECT * EXCLUDE (payload, old_fields, new_fields), 0 AS sub, old_fields AS image
FROM well_formed_lines WHERE op <> 'c'
UNION ALL
SELECT * EXCLUDE (payload, old_fields, new_fields), 1, new_fields
FROM well_formed_lines WHERE op <> 'd'
