SELECT * EXCLUDE (seq, sub), if(seq IS NULL, 'dump', 'log') AS origin FROM (
    SELECT d.* FROM transaction_dump d JOIN source_dbs USING (dbId) WHERE dump_seq IS NOT NULL
    UNION ALL BY NAME
    SELECT c.* EXCLUDE (row_kind, committed_at)
    FROM transaction_changes c JOIN source_dbs USING (dbId) WHERE seq > dump_seq
)
QUALIFY sub IS DISTINCT FROM 0 AND row_number() OVER (
    PARTITION BY transactionID, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
