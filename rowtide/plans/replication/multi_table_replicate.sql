-- uses: replicate_transaction, replicate_api_logs, replicate_chargeback, replicate_refund_requests
SELECT 'transaction' AS table_name, transactionID AS row_key, dbId, createdDate, updatedDate,
    amount, status::VARCHAR AS state
FROM replicate_transaction
UNION ALL
SELECT 'api_logs', logId, dbId, createdDate, NULL, NULL, ResponseCode FROM replicate_api_logs
UNION ALL
SELECT 'chargeback', chargebackId, dbId, createdDate, updatedDate, amount, status
FROM replicate_chargeback
UNION ALL
SELECT 'refund_requests', id, dbId, createdDate, updatedDate, amount, status::VARCHAR
FROM replicate_refund_requests
