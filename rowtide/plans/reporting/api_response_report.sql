WITH calls AS (
    SELECT *, CASE WHEN json_valid(Response) THEN Response::JSON END AS body,
        CASE WHEN json_type(body, '$.latencyMs') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.latencyMs' AS BIGINT) END AS latency
    FROM wh_api_logs
)
SELECT c.createdDate::DATE AS day, operatorID, ResponseCode, count(*) AS call_count,
    count(latency) AS timed_count, sum(latency) / count(latency) AS mean_latency_ms,
    max(latency) AS max_latency_ms
FROM calls c LEFT JOIN wh_transaction p
    ON p.dbId = c.dbId AND p.transactionID = c.transaction_transactionID
GROUP BY ALL
