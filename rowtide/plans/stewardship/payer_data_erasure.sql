WITH stored AS (
    SELECT DISTINCT source_table, dbId, row_key, seq, sub, mobileNo, cnic, codeOTP, paymentToken,
        amount, createdDate
    FROM (
        SELECT 'wh_transaction' AS source_table, transactionID AS row_key, * FROM wh_transaction
        UNION ALL BY NAME
        SELECT 'wh_refund_requests' AS source_table, id AS row_key, * FROM wh_refund_requests
        UNION ALL BY NAME
        SELECT 'transaction_dump' AS source_table, transactionID AS row_key, * FROM transaction_dump
        UNION ALL BY NAME
        SELECT 'transaction_changes' AS source_table, transactionID AS row_key, *
        FROM transaction_changes
        UNION ALL BY NAME
        SELECT 'refund_changes' AS source_table, id AS row_key, * FROM refund_changes
    )
),
judged AS (
    SELECT *, coalesce(mobileNo NOT IN ('', '00000000000')
        AND max(createdDate) OVER (PARTITION BY mobileNo) < TIMESTAMP '2024-03-01', false) AS erased
    FROM stored
)
SELECT source_table, dbId, row_key, seq, sub,
    if(erased, NULL, mobileNo) AS mobileNo, if(erased, NULL, cnic) AS cnic,
    if(erased, NULL, codeOTP) AS codeOTP, if(erased, NULL, paymentToken) AS paymentToken,
    amount, erased
FROM judged
