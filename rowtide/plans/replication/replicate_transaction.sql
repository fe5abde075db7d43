-- uses: typed_transaction
SELECT * EXCLUDE (line_id, sub, seq, op, batch_id, db, start_seq) FROM (
    FROM wh_transaction
    UNION ALL BY NAME
    FROM typed_transaction WHERE db = 'pay_core' AND seq > start_seq
)
QUALIFY row_number() OVER (
    PARTITION BY transactionID, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
