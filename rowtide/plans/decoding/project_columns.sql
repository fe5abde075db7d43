WITH narrowed AS (
    SELECT DISTINCT dbId, seq, sub, row_kind,
        transactionID, merchantID, operatorID, status, amount, currency, createdDate
    FROM transaction_changes
)
SELECT * FROM narrowed
QUALIFY count(*) OVER (
    PARTITION BY dbId, seq,
        transactionID, merchantID, operatorID, status, amount, currency, createdDate
) = 1
