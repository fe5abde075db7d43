-- uses: valid_images, declared_columns
SELECT line_id, sub, table_name, column_name, image[column_name] AS sent,
    sent LIKE '%Z' AS is_instant,
    try_cast(left(sent, 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(is_instant, 'Asia/Karachi', 'UTC') AS wall_clock
FROM valid_images JOIN declared_columns USING (table_name)
WHERE kind = 'time' AND sent IS NOT NULL
