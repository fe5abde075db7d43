-- The images of the valid chargeback lines, in their declared types.
-- uses: valid_images
SELECT line_id, sub, seq, op, batch_id, db, start_seq,
    try_cast(image['chargebackId'] AS BIGINT) AS chargebackId,
    try_cast(image['merchantId'] AS BIGINT) AS merchantId,
    try_cast(image['operatorId'] AS BIGINT) AS operatorId,
    try_cast(image['transactionId'] AS BIGINT) AS transactionId,
    try_cast(image['amount'] AS DECIMAL(11, 2)) AS amount,
    try_cast(left(image['createdDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['createdDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS createdDate,
    try_cast(left(image['updatedDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['updatedDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS updatedDate,
    image['status'] AS status,
    image['remarks'] AS remarks,
    try_cast(image['refundMode'] AS INT) AS refundMode,
    try_cast(left(image['approvalExpiry'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['approvalExpiry'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS approvalExpiry,
    image['operatorComments'] AS operatorComments,
    image['merchantComments'] AS merchantComments,
    image['operatorfile'] AS operatorfile,
    image['merchantfile'] AS merchantfile,
    dbId
FROM valid_images
WHERE table_name = 'chargeback'
