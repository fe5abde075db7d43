WITH answers AS (
    SELECT transaction_transactionID AS transactionID, dbId, logId, ResponseCode
    FROM wh_api_logs WHERE ResponseCode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_transactionID, dbId ORDER BY logId DESC) = 1
)
SELECT transactionID, dbId, operatorID, status, amount,
    CASE WHEN status = 2 AND logId IS NULL THEN 'paid_without_answer'
         WHEN status = 2 AND ResponseCode <> '0000' THEN 'paid_not_confirmed'
         WHEN status IS DISTINCT FROM 2 AND ResponseCode = '0000' THEN 'confirmed_not_paid'
    END AS finding,
    logId, ResponseCode
FROM wh_transaction LEFT JOIN answers USING (transactionID, dbId)
WHERE finding IS NOT NULL
