-- uses: replica_at_export, payment_export
WITH compared AS (
    SELECT transactionID, dbId, sub,
        r.dbId IS NOT NULL AS in_replica, e.dbId IS NOT NULL AS in_source,
        if(in_replica AND in_source, [
            c FOR c IN json_keys(to_json(e))
            IF (to_json(e) ->> c) IS DISTINCT FROM (to_json(r) ->> c)
        ], []) AS differing_columns,
        r.amount AS replica_amount, e.amount AS source_amount
    FROM replica_at_export r FULL JOIN payment_export e USING (transactionID, dbId)
)
SELECT transactionID, dbId,
    CASE WHEN NOT in_replica THEN 'missing'
         WHEN NOT in_source AND sub = 0 THEN 'kept_delete'
         WHEN NOT in_source THEN 'extra'
         WHEN len(differing_columns) > 0 THEN 'differs'
    END AS finding,
    differing_columns, replica_amount, source_amount
FROM compared
WHERE finding IS NOT NULL
