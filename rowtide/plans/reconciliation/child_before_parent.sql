-- uses: valid_images
WITH parents AS (
    SELECT * FROM valid_images WHERE op = 'c' AND table_name = 'transaction'
    QUALIFY row_number() OVER (PARTITION BY db, row_key ORDER BY line_id) = 1
)
SELECT c.line_id, c.db, c.table_name, c.row_key, p.row_key AS transactionID,
    p.line_id AS parent_line_id, epoch_us(p.received_at) - epoch_us(c.received_at) AS wait_us
FROM valid_images c JOIN parents p ON p.db = c.db AND p.row_key = try_cast(
    c.image[if(c.table_name = 'api_logs', 'transaction_transactionID', 'transactionId')] AS BIGINT)
WHERE c.op = 'c' AND c.table_name <> 'transaction' AND c.line_id < p.line_id
