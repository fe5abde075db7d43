WITH versions AS (
    SELECT 'transaction' AS table_name, transactionID AS row_key, dbId,
        transactionID AS payment_key, amount, status::VARCHAR AS state, seq, sub
    FROM (FROM transaction_changes UNION ALL BY NAME FROM wh_transaction)
    UNION ALL
    SELECT 'api_logs', logId, dbId, transaction_transactionID, NULL, ResponseCode, seq, sub
    FROM (FROM api_log_changes UNION ALL BY NAME FROM wh_api_logs)
    UNION ALL
    SELECT 'chargeback', chargebackId, dbId, transactionId, amount, status, seq, sub
    FROM (FROM chargeback_changes UNION ALL BY NAME FROM wh_chargeback)
    UNION ALL
    SELECT 'refund_requests', id, dbId, transactionId, amount, status::VARCHAR, seq, sub
    FROM (FROM refund_changes UNION ALL BY NAME FROM wh_refund_requests)
),
cuts AS (
    SELECT dbId, if(count(head) = 4, min(head), NULL) AS cut_seq
    FROM (SELECT table_name, dbId, max(seq) AS head FROM versions GROUP BY ALL)
    GROUP BY dbId
),
judged AS (
    SELECT *, seq IS NULL OR coalesce(seq <= cut_seq, false) AS published
    FROM versions JOIN cuts USING (dbId)
),
held AS (
    SELECT table_name, row_key, dbId, count(DISTINCT seq) FILTER (NOT published) AS held_changes
    FROM judged
    GROUP BY ALL
)
SELECT table_name, row_key, dbId, payment_key, amount, state, seq AS applied_seq, cut_seq,
    held_changes
FROM judged JOIN held USING (table_name, row_key, dbId)
WHERE published
QUALIFY row_number() OVER (
    PARTITION BY table_name, row_key, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
