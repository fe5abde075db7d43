SELECT transactionID, dbId, merchantID, amount, createdDate,
    lag(transactionID) OVER alike AS previous_id,
    date_sub('second', lag(createdDate) OVER alike, createdDate) AS gap_seconds
FROM wh_transaction
WHERE status = 2 AND merchantID IS NOT NULL AND amount IS NOT NULL AND createdDate IS NOT NULL
    AND mobileNo NOT IN ('', '00000000000')
WINDOW alike AS (
    PARTITION BY dbId, merchantID, mobileNo, amount, currency ORDER BY createdDate, transactionID)
QUALIFY gap_seconds <= 600
