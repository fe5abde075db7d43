WITH rates AS (
    SELECT date_trunc('month', createdDate)::DATE AS month, merchantID, count(*) AS paid_count,
        count(d.dbId) AS disputed_count, count(d.dbId) / count(*) AS dispute_rate
    FROM wh_transaction p
    LEFT JOIN (SELECT DISTINCT transactionId, dbId FROM wh_chargeback) d
        ON d.dbId = p.dbId AND d.transactionId = p.transactionID
    WHERE status = 2 AND merchantID IS NOT NULL AND createdDate IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY dispute_rate DESC) AS rate_rank FROM rates
