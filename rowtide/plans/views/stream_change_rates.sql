-- uses: well_formed_lines
SELECT db, table_name, date_trunc('hour', committed_at) AS hour_start,
    count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, max(seq) AS max_seq
FROM well_formed_lines
GROUP BY ALL
