WITH stays AS (
    SELECT * FROM (
        SELECT DISTINCT transactionID, dbId, seq, status, committed_at
        FROM transaction_changes WHERE sub = 1
    )
    WINDOW log AS (PARTITION BY transactionID, dbId ORDER BY seq)
    QUALIFY row_number() OVER log = 1 OR status IS DISTINCT FROM lag(status) OVER log
), moves AS (
    SELECT transactionID, dbId, lag(status) OVER log AS from_status, status AS to_status,
        epoch_us(committed_at) - epoch_us(lag(committed_at) OVER log) AS micros
    FROM stays
    WINDOW log AS (PARTITION BY transactionID, dbId ORDER BY seq)
)
SELECT dbId, from_status, to_status, count(*) AS transitions,
    count(DISTINCT transactionID) AS payments,
    sum(micros) / 1e6 / count(*) AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM moves
WHERE micros IS NOT NULL
GROUP BY ALL
