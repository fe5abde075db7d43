-- uses: payment_export
WITH stale AS (
    SELECT w.* FROM wh_transaction w JOIN source_dbs USING (dbId) WHERE dump_seq IS NOT NULL
)
SELECT *, 'c' AS op, []::VARCHAR[] AS changed_columns
FROM payment_export ANTI JOIN stale USING (transactionID, dbId)
UNION ALL
SELECT *, 'd', [] FROM stale ANTI JOIN payment_export USING (transactionID, dbId)
UNION ALL
SELECT e.*, 'u',
    [c FOR c IN json_keys(to_json(e)) IF (to_json(e) ->> c) IS DISTINCT FROM (to_json(s) ->> c)]
FROM payment_export e JOIN stale s USING (transactionID, dbId)
WHERE e IS DISTINCT FROM s
