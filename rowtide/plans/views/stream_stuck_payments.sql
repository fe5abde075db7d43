WITH starts AS (
    SELECT * FROM transaction_changes WHERE row_kind = '+I'
    QUALIFY row_number() OVER (PARTITION BY transactionID, dbId ORDER BY seq) = 1
), outcomes AS (
    SELECT transactionID, dbId, merchantID, committed_at AS started_at, (
        SELECT min(f.committed_at) FROM transaction_changes f
        WHERE f.transactionID = s.transactionID AND f.dbId = s.dbId
            AND f.sub = 1 AND f.status IN (2, 3) AND f.seq >= s.seq
    ) AS finished_at
    FROM starts s
)
SELECT * FROM outcomes
WHERE (finished_at IS NULL OR finished_at > started_at + INTERVAL 30 MINUTE)
    AND started_at + INTERVAL 30 MINUTE <= (SELECT max(committed_at) FROM transaction_changes)
