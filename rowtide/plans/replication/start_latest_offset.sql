-- uses: typed_chargeback, well_formed_lines
SELECT * EXCLUDE (line_id, sub, seq, op, batch_id, db, start_seq) FROM (
    FROM wh_chargeback
    UNION ALL BY NAME
    FROM typed_chargeback t
    WHERE dbId IS NOT NULL AND coalesce(seq > (
        SELECT max(l.seq) FROM well_formed_lines l WHERE l.db = t.db AND received_at < '2024-05-01'
    ), true)
)
QUALIFY row_number() OVER (
    PARTITION BY chargebackId, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
