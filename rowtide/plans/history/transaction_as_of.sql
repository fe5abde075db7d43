-- uses: payment_rows
SELECT * EXCLUDE (seq, sub, committed_at), seq AS as_of_seq
FROM payment_rows
WHERE seq IS NULL OR committed_at <= '2024-05-15'
QUALIFY sub IS DISTINCT FROM 0 AND row_number() OVER (
    PARTITION BY transactionID, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
