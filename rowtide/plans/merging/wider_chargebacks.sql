-- The chargeback images to apply, typed by the newer declaration.
-- uses: line_images, line_faults
WITH invalid AS (
    SELECT line_id FROM line_faults WHERE NOT list_has_all(['amount', 'refundMode'], bad_columns)
    UNION
    SELECT line_id FROM line_images
    WHERE image['amount'] NOT SIMILAR TO '-?[0-9]{1,13}(\.[0-9]{1,2})?'
        OR image['refundMode'] NOT SIMILAR TO '-?[0-9]+'
        OR try_cast(coalesce(image['refundMode'], '0') AS BIGINT) IS NULL
)
SELECT line_id, sub, seq,
    try_cast(image['chargebackId'] AS BIGINT) AS chargebackId,
    try_cast(image['merchantId'] AS BIGINT) AS merchantId,
    try_cast(image['operatorId'] AS BIGINT) AS operatorId,
    try_cast(image['transactionId'] AS BIGINT) AS transactionId,
    try_cast(image['amount'] AS DECIMAL(15, 2)) AS amount,
    try_cast(left(image['createdDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['createdDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS createdDate,
    try_cast(left(image['updatedDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['updatedDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS updatedDate,
    image['status'] AS status,
    image['remarks'] AS remarks,
    try_cast(image['refundMode'] AS BIGINT) AS refundMode,
    try_cast(left(image['approvalExpiry'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['approvalExpiry'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS approvalExpiry,
    image['operatorComments'] AS operatorComments,
    image['merchantComments'] AS merchantComments,
    image['operatorfile'] AS operatorfile,
    image['merchantfile'] AS merchantfile,
    image['reasonCode'] AS reasonCode,
    dbId
FROM line_images JOIN source_dbs USING (db) ANTI JOIN invalid USING (line_id)
WHERE table_name = 'chargeback' AND seq > start_seq
