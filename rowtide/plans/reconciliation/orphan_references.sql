WITH pointers AS (
    SELECT 'api_logs' AS child_table, logId AS child_key, dbId, 'transaction' AS parent_table,
        transaction_transactionID AS parent_key
    FROM wh_api_logs
    UNION ALL
    SELECT 'chargeback', chargebackId, dbId, 'transaction', transactionId FROM wh_chargeback
    UNION ALL
    SELECT 'refund_requests', id, dbId, 'transaction', transactionId FROM wh_refund_requests
    UNION ALL
    SELECT 'refund_requests', id, dbId, 'chargeback', chargebackId FROM wh_refund_requests
), parents AS (
    SELECT 'transaction' AS parent_table, transactionID AS parent_key, dbId FROM wh_transaction
    UNION ALL
    SELECT 'chargeback', chargebackId, dbId FROM wh_chargeback
)
SELECT *, EXISTS (
    FROM parents p WHERE p.parent_table = c.parent_table AND p.parent_key = c.parent_key
) AS in_other_db
FROM pointers c ANTI JOIN parents USING (parent_table, parent_key, dbId)
WHERE parent_key IS NOT NULL
