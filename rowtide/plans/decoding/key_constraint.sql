-- uses: line_images, declared_columns
WITH keys AS (
    SELECT db, table_name, image[column_name] IS NULL AS keyless,
        try_cast(regexp_extract(image[column_name], '^-?[0-9]+$') AS BIGINT) AS row_key,
        count(*) AS images, count(DISTINCT seq) FILTER (op = 'c') AS inserts
    FROM line_images JOIN declared_columns USING (table_name)
    WHERE place = 1
    GROUP BY ALL
)
SELECT db, table_name, sum(images)::BIGINT AS image_count,
    coalesce(sum(images) FILTER (keyless), 0)::BIGINT AS keyless_images,
    coalesce(sum(images) FILTER (row_key IS NULL AND NOT keyless), 0)::BIGINT AS unfit_keys,
    count(row_key) AS key_count, count(row_key) FILTER (inserts > 1) AS reinserted_keys
FROM keys
GROUP BY ALL
