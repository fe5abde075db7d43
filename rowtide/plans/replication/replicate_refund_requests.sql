-- uses: typed_refund_requests
SELECT * EXCLUDE (line_id, sub, seq, op, batch_id, db, start_seq) FROM (
    FROM wh_refund_requests
    UNION ALL BY NAME
    FROM typed_refund_requests WHERE db = 'pay_core' AND seq > start_seq
)
QUALIFY row_number() OVER (
    PARTITION BY id, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
