WITH entries AS (
    SELECT merchantID, currency, createdDate, 1 AS payment, amount, feeAmount, NULL AS refunded
    FROM wh_transaction WHERE status = 2
    UNION ALL
    SELECT merchantId, currency, createdDate, NULL, NULL, NULL, amount
    FROM wh_refund_requests WHERE status = 2
), days AS (
    SELECT merchantID,
        coalesce(nullif(translate(
            trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ), ''), 'UNKNOWN') AS currency,
        createdDate::DATE AS day, count(payment) AS payment_count,
        coalesce(sum(amount), 0)::DECIMAL(21, 2) AS gross,
        coalesce(sum(feeAmount), 0)::DECIMAL(21, 2) AS fees,
        coalesce(sum(refunded), 0)::DECIMAL(21, 2) AS refunds
    FROM entries
    WHERE merchantID IS NOT NULL AND createdDate IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, (gross - fees - refunds)::DECIMAL(21, 2) AS net,
    (sum(net) OVER (PARTITION BY merchantID, currency ORDER BY day))::DECIMAL(21, 2) AS balance
FROM days
