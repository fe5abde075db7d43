-- uses: payment_rows
WITH images AS (
    SELECT DISTINCT dbId, seq, coalesce(sub, 1) AS sub, transactionID,
        struct_pack(*COLUMNS(* EXCLUDE (seq, sub, committed_at))) AS image
    FROM payment_rows
)
SELECT dbId, seq, sub, transactionID,
    CASE WHEN sub = 0 AND lag(sub) OVER log IS NULL THEN 'unknown_row'
         WHEN sub = 0 AND lag(sub) OVER log = 0 THEN 'missing_new'
         WHEN sub = 1 AND lag(sub) OVER log = 1 THEN 'missing_old'
         WHEN sub = 0 AND image IS DISTINCT FROM lag(image) OVER log THEN 'stale_image'
    END AS problem,
    lag(seq) OVER log AS previous_seq
FROM images
WINDOW log AS (PARTITION BY transactionID, dbId ORDER BY seq NULLS FIRST, sub)
QUALIFY problem IS NOT NULL
