WITH calls AS (
    SELECT dbId, transaction_transactionID AS transactionID, committed_at, ResponseCode,
        committed_at > INTERVAL 5 MINUTE + lag(committed_at) OVER (
            PARTITION BY dbId, transaction_transactionID ORDER BY committed_at) AS after_pause
    FROM (SELECT DISTINCT * FROM api_log_changes)
    WHERE row_kind = '+I' AND transaction_transactionID IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY dbId, transactionID ORDER BY committed_at)
            AS burst
    FROM calls
)
SELECT dbId, transactionID, min(committed_at) AS first_at, max(committed_at) AS last_at,
    count(*) AS call_count, count(*) FILTER (ResponseCode <> '0000') AS error_count
FROM numbered
GROUP BY dbId, transactionID, burst
