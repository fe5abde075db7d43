-- The images of the valid refund_requests lines, in their declared types.
-- uses: valid_images
SELECT line_id, sub, seq, op, batch_id, db, start_seq,
    try_cast(image['id'] AS BIGINT) AS id,
    image['mobileNo'] AS mobileNo,
    try_cast(image['transactionId'] AS BIGINT) AS transactionId,
    image['referenceNumber'] AS referenceNumber,
    try_cast(image['status'] AS INT) AS status,
    try_cast(left(image['createdDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['createdDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS createdDate,
    image['cnic'] AS cnic,
    try_cast(image['amount'] AS DECIMAL(11, 2)) AS amount,
    image['payment_ids'] AS payment_ids,
    try_cast(image['isPartial'] AS INT) AS isPartial,
    try_cast(left(image['updatedDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['updatedDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS updatedDate,
    try_cast(image['merchantId'] AS BIGINT) AS merchantId,
    try_cast(image['operatorId'] AS BIGINT) AS operatorId,
    try_cast(image['payableAmount'] AS DECIMAL(11, 2)) AS payableAmount,
    try_cast(image['chargedAmount'] AS DECIMAL(11, 2)) AS chargedAmount,
    try_cast(image['payableRefund'] AS DECIMAL(11, 2)) AS payableRefund,
    try_cast(image['feeAmount'] AS DECIMAL(11, 2)) AS feeAmount,
    try_cast(image['feeAppliedState'] AS INT) AS feeAppliedState,
    image['mode'] AS mode,
    image['refundUserKey'] AS refundUserKey,
    try_cast(image['chargebackId'] AS BIGINT) AS chargebackId,
    try_cast(image['isManualRefund'] AS INT) AS isManualRefund,
    image['userKey'] AS userKey,
    image['currency'] AS currency,
    dbId
FROM valid_images
WHERE table_name = 'refund_requests'
