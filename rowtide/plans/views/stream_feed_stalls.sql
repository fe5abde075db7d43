-- uses: well_formed_lines
SELECT dbId, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY dbId ORDER BY received_at) AS resumed_at,
    date_sub('second', silent_from, resumed_at) AS silent_seconds
FROM (SELECT DISTINCT dbId, received_at FROM well_formed_lines JOIN source_dbs USING (db))
QUALIFY resumed_at > silent_from + INTERVAL 30 MINUTE
