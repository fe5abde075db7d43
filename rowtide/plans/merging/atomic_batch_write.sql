-- uses: typed_transaction, decoded_lines, line_faults
SELECT transactionID, dbId, status, amount, updatedDate, seq, batch_id
FROM typed_transaction
WHERE db = 'pay_core' AND batch_id NOT IN (
    SELECT batch_id FROM decoded_lines
    WHERE reason IS NOT NULL OR (db = 'pay_core' AND table_name = 'transaction'
        AND line_id IN (SELECT line_id FROM line_faults))
)
QUALIFY row_number() OVER (PARTITION BY transactionID ORDER BY seq DESC, sub DESC, line_id DESC) = 1
