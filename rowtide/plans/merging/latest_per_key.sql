SELECT * FROM transaction_changes
QUALIFY row_number() OVER (PARTITION BY transactionID, dbId ORDER BY seq DESC, sub DESC) = 1
