WITH refunds AS (
    SELECT p.transactionID, p.dbId, p.merchantID,
        if(p.status = 2, p.amount, 0)::DECIMAL(11, 2) AS collected, r.id, r.amount,
        sum(r.amount) OVER (PARTITION BY p.transactionID, p.dbId ORDER BY r.id) AS so_far
    FROM wh_transaction p
    JOIN wh_refund_requests r ON r.dbId = p.dbId AND r.transactionId = p.transactionID
    WHERE r.status = 2 AND r.amount IS NOT NULL
)
SELECT transactionID, dbId, merchantID, collected, count(*) AS refund_count,
    sum(amount)::DECIMAL(21, 2) AS refunded, (sum(amount) - collected)::DECIMAL(21, 2) AS excess,
    min(id) FILTER (so_far > collected) AS first_excess_id
FROM refunds
GROUP BY transactionID, dbId, merchantID, collected
HAVING sum(amount) > collected
