-- uses: well_formed_lines
WITH firsts AS (
    SELECT db, table_name, committed_at::DATE AS committed_day,
        epoch_us(received_at) - epoch_us(committed_at) AS delay
    FROM well_formed_lines
    QUALIFY row_number() OVER (PARTITION BY db, seq ORDER BY line_id) = 1
), sorted AS (
    SELECT db, table_name, committed_day, count(*) AS change_count,
        count(*) FILTER (delay < 1000000) AS sub_second_count, list(delay ORDER BY delay) AS delays
    FROM firsts
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(50 * change_count + 99) // 100] AS p50_us,
    delays[(95 * change_count + 99) // 100] AS p95_us,
    delays[(99 * change_count + 99) // 100] AS p99_us, delays[change_count] AS max_us
FROM sorted
