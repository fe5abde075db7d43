-- uses: valid_images
SELECT table_name, batch_id, count(*) FILTER (op = 'c') AS inserts,
    count(DISTINCT line_id) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(*) AS rows_synced, count(DISTINCT row_key) AS keys_synced
FROM valid_images
WHERE db = 'pay_core' AND seq > start_seq
GROUP BY ALL
