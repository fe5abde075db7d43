SELECT DISTINCT * FROM transaction_changes WHERE committed_at >= '2024-05-15'
UNION ALL
SELECT * FROM transaction_changes WHERE committed_at < '2024-05-15'
QUALIFY row_number() OVER (PARTITION BY transactionID, dbId ORDER BY seq DESC, sub DESC) = 1
