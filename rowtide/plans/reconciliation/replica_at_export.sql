-- The merged payments of the exported databases, at the log position of the export.
-- uses: payment_rows
SELECT p.* EXCLUDE (seq, committed_at)
FROM payment_rows p JOIN source_dbs USING (dbId)
WHERE dump_seq IS NOT NULL AND (seq IS NULL OR seq <= dump_seq)
QUALIFY row_number() OVER (
    PARTITION BY transactionID, p.dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
