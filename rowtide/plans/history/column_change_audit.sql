WITH cells AS (
    SELECT DISTINCT * FROM (
        SELECT dbId, seq, sub, committed_at, transactionID AS row_key,
            COLUMNS(* EXCLUDE (seq, sub, row_kind, dbId, committed_at))::VARCHAR
        FROM transaction_changes
    ) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (dbId, seq, sub, committed_at, row_key)))
    )
), shown AS (
    SELECT *,
        if(column_name IN ('codeOTP', 'paymentToken', 'cnic') AND cell IS NOT NULL, '***', cell)
            AS masked
    FROM cells
)
SELECT dbId, seq, column_name, n.row_key AS transactionID, n.committed_at,
    o.masked AS old_value, n.masked AS new_value
FROM shown o JOIN shown n USING (dbId, seq, column_name)
WHERE o.sub = 0 AND n.sub = 1 AND o.cell IS DISTINCT FROM n.cell
