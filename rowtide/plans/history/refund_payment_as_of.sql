SELECT r.dbId, r.seq, r.id, r.transactionId, r.amount,
    CASE WHEN p.sub = 1 THEN 'log' WHEN p.sub = 0 THEN 'deleted'
         WHEN w.dbId IS NOT NULL THEN 'warehouse' ELSE 'none' END AS found_in,
    p.seq AS payment_seq,
    CASE found_in WHEN 'log' THEN p.status WHEN 'warehouse' THEN w.status END AS payment_status,
    CASE found_in WHEN 'log' THEN p.amount WHEN 'warehouse' THEN w.amount END AS payment_amount
FROM refund_changes r
LEFT JOIN transaction_changes p
    ON p.dbId = r.dbId AND p.transactionID = r.transactionId AND p.seq < r.seq
LEFT JOIN wh_transaction w ON w.dbId = r.dbId AND w.transactionID = r.transactionId
WHERE r.row_kind = '+I'
QUALIFY row_number() OVER (PARTITION BY r.dbId, r.seq ORDER BY p.seq DESC, p.sub DESC) = 1
