-- uses: typed_refund_requests
SELECT * EXCLUDE (seq, sub, line_id) FROM (
    SELECT * FROM wh_refund_requests
    UNION ALL BY NAME
    SELECT c.* EXCLUDE (row_kind, committed_at)
    FROM refund_changes c JOIN source_dbs USING (dbId) WHERE seq > start_seq
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, batch_id, db, start_seq) FROM typed_refund_requests WHERE seq > start_seq
)
QUALIFY row_number() OVER (
    PARTITION BY id, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC NULLS LAST) = 1
