-- The well-formed lines that break their table's declaration.
-- uses: line_images, declared_columns
WITH judged AS (
    SELECT line_id, place, column_name, image[column_name] AS sent,
        CASE kind
            WHEN 'bigint' THEN sent SIMILAR TO '-?[0-9]+' AND try_cast(sent AS BIGINT) IS NOT NULL
            WHEN 'int' THEN sent SIMILAR TO '-?[0-9]+' AND try_cast(sent AS INTEGER) IS NOT NULL
            WHEN 'money' THEN sent SIMILAR TO '-?[0-9]{1,9}(\.[0-9]{1,2})?'
            WHEN 'time' THEN
                sent SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?Z?'
                AND year(try_cast(left(sent, 19) AS TIMESTAMP)) > 0
        END AS fits
    FROM line_images JOIN declared_columns USING (table_name)
    WHERE kind <> 'string'
)
SELECT line_id,
    CASE WHEN bool_or(sent IS NULL) THEN 'null_key' ELSE 'bad_value' END AS reason,
    list(column_name ORDER BY place) AS bad_columns
FROM judged
WHERE CASE WHEN sent IS NULL THEN place = 1 ELSE fits IS NOT TRUE END
GROUP BY line_id
