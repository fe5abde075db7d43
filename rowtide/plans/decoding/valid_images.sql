-- The images of valid lines with their key and, for a registered database, its id and start.
-- uses: line_images, line_faults, declared_columns
SELECT i.*, try_cast(image[column_name] AS BIGINT) AS row_key, dbId, start_seq
FROM line_images i
JOIN declared_columns USING (table_name)
LEFT JOIN source_dbs USING (db)
WHERE place = 1 AND line_id NOT IN (SELECT line_id FROM line_faults)
