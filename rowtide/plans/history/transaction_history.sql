WITH ordered AS (
    SELECT *, count(*) FILTER (sub = 1) OVER log AS version_no, seq AS from_seq,
        lead(seq) OVER log AS to_seq, committed_at AS valid_from,
        lead(committed_at) OVER log AS valid_to
    FROM (
        SELECT DISTINCT * EXCLUDE (dbId, row_kind), dbId FROM transaction_changes
    )
    WINDOW log AS (PARTITION BY transactionID, dbId ORDER BY seq, sub)
)
SELECT * EXCLUDE (seq, sub, committed_at), to_seq IS NULL AS is_current FROM ordered WHERE sub = 1
