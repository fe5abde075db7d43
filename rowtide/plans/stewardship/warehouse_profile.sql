WITH cells AS (
    SELECT 'transaction' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_transaction)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE dbId)))
    UNION ALL
    SELECT 'api_logs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_api_logs)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE dbId)))
    UNION ALL
    SELECT 'chargeback', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_chargeback)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE dbId)))
    UNION ALL
    SELECT 'refund_requests', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_refund_requests)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE dbId)))
),
ranked AS (
    SELECT cells.*, data_type = 'VARCHAR' AS is_text,
        if(data_type = 'TIMESTAMP', split_part(text, '.', 1), text) AS shown,
        CASE data_type WHEN 'VARCHAR' THEN NULL
                       WHEN 'TIMESTAMP' THEN epoch_us(try_cast(text AS TIMESTAMP))
                       ELSE try_cast(text AS DECIMAL(38, 2))
        END AS magnitude
    FROM cells JOIN information_schema.columns AS declared
        ON declared.table_name = 'wh_' || cells.table_name
        AND declared.column_name = cells.column_name
)
SELECT table_name, dbId::BIGINT AS dbId, column_name, count(*) AS row_count,
    count(*) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
    arg_min(shown, magnitude) AS min_value, arg_max(shown, magnitude) AS max_value,
    if(is_text, count(*) FILTER (text = ''), NULL) AS empty_count,
    if(is_text, max(length(text)), NULL) AS max_length
FROM ranked
GROUP BY table_name, dbId, column_name, is_text
