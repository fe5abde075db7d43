WITH settled AS (
    SELECT 'transaction' AS table_name, transactionID AS row_key, dbId, merchantID, amount,
        feeAmount, payableAmount AS payable
    FROM wh_transaction WHERE status = 2
    UNION ALL
    SELECT 'refund_requests', id, dbId, merchantId, amount, feeAmount, payableRefund
    FROM wh_refund_requests WHERE status = 2
)
SELECT *,
    if(amount IS NULL OR feeAmount IS NULL OR payable IS NULL, 'incomplete', 'mismatch') AS finding,
    (payable - (amount - feeAmount))::DECIMAL(13, 2) AS difference
FROM settled
WHERE difference IS DISTINCT FROM 0
