-- uses: well_formed_lines
SELECT db, table_name, op, count(*) AS line_count, min(seq) AS min_seq, max(seq) AS max_seq
FROM well_formed_lines
WHERE NOT regexp_matches(payload, '[\r\n]')
GROUP BY ALL
