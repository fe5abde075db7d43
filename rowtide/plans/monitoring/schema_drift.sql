-- uses: line_images, declared_columns
WITH sent AS (
    SELECT DISTINCT line_id, db, table_name, seq, unnest(map_keys(image)) AS field_name
    FROM line_images SEMI JOIN declared_columns USING (table_name)
)
SELECT db, s.table_name, field_name, count(*) AS line_count, min(seq) AS first_seq,
    max(seq) AS last_seq, column_name AS declared_twin
FROM sent s LEFT JOIN declared_columns d
    ON d.table_name = s.table_name AND lower(column_name) = lower(field_name)
    AND strlen(field_name) = length(field_name)
WHERE column_name IS DISTINCT FROM field_name
GROUP BY ALL
