-- uses: typed_chargeback
SELECT * EXCLUDE (line_id, sub, seq, op, batch_id, db, start_seq) FROM (
    FROM wh_chargeback
    UNION ALL BY NAME
    FROM typed_chargeback WHERE db = 'pay_core' AND seq > start_seq
)
QUALIFY row_number() OVER (
    PARTITION BY chargebackId, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
