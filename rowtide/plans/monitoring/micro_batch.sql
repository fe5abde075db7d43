WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY dbId ORDER BY seq, sub) - 1) // 100 AS batch_no
    FROM (SELECT DISTINCT dbId, seq, sub, transactionID FROM transaction_changes)
)
SELECT dbId, batch_no, count(*) AS row_count, count(DISTINCT transactionID) AS key_count,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM numbered
GROUP BY ALL
