-- Each payment's latest change row, or else its warehouse row.
-- uses: payment_rows
SELECT * EXCLUDE (committed_at) FROM payment_rows
QUALIFY row_number() OVER (
    PARTITION BY transactionID, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
