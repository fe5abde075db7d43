-- uses: well_formed_lines
WITH judged AS (
    SELECT db, received_at::DATE AS received_day,
        CASE WHEN line_id > min(line_id) OVER (PARTITION BY db, seq) THEN 'redelivered'
             WHEN seq < max(seq) OVER (PARTITION BY db ORDER BY line_id) THEN 'late'
             ELSE 'in_order'
        END AS verdict
    FROM well_formed_lines
)
SELECT db, received_day, count(*) AS line_count,
    count(*) FILTER (verdict = 'redelivered') AS redelivered,
    count(*) FILTER (verdict = 'late') AS late, count(*) FILTER (verdict = 'in_order') AS in_order
FROM judged
GROUP BY ALL
