-- uses: merged_refunds, apply_mirror
SELECT r.id, r.dbId, r.transactionId, r.status AS refund_status, r.amount AS refund_amount,
    p.dbId IS NOT NULL AS payment_found, p.status AS payment_status, p.amount AS payment_amount,
    p.merchantID
FROM merged_refunds r
LEFT JOIN apply_mirror p ON p.dbId = r.dbId AND p.transactionID = r.transactionId
WHERE r.sub IS DISTINCT FROM 0
