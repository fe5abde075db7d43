-- uses: valid_images
SELECT line_id, sub,
    CASE WHEN op = 'c' THEN '+I' WHEN op = 'd' THEN '-D' WHEN sub = 0 THEN '-U' ELSE '+U' END
        AS row_kind,
    dbId, table_name, seq, row_key,
    count(DISTINCT row_key) OVER (PARTITION BY line_id) > 1 AS key_changed
FROM valid_images
WHERE dbId IS NOT NULL
