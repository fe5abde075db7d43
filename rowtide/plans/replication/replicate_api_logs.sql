-- uses: typed_api_logs
SELECT * EXCLUDE (line_id, sub, seq, op, batch_id, db, start_seq) FROM (
    FROM wh_api_logs
    UNION ALL BY NAME
    FROM typed_api_logs WHERE db = 'pay_core' AND seq > start_seq
)
QUALIFY row_number() OVER (
    PARTITION BY logId, dbId ORDER BY seq DESC NULLS LAST, sub DESC, line_id DESC) = 1
