-- The images of the valid transaction lines, in their declared types.
-- uses: valid_images
SELECT line_id, sub, seq, op, batch_id, db, start_seq,
    try_cast(image['transactionID'] AS BIGINT) AS transactionID,
    image['ACR'] AS ACR,
    try_cast(image['amount'] AS DECIMAL(11, 2)) AS amount,
    image['codeOTP'] AS codeOTP,
    try_cast(left(image['createdDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['createdDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS createdDate,
    image['mobileNo'] AS mobileNo,
    try_cast(image['status'] AS INT) AS status,
    try_cast(image['transactionType'] AS INT) AS transactionType,
    try_cast(left(image['updatedDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['updatedDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS updatedDate,
    image['userKey'] AS userKey,
    try_cast(image['merchantID'] AS BIGINT) AS merchantID,
    try_cast(image['operatorID'] AS BIGINT) AS operatorID,
    try_cast(image['productID'] AS BIGINT) AS productID,
    image['transactionPeriod'] AS transactionPeriod,
    try_cast(image['processed'] AS INT) AS processed,
    try_cast(image['action'] AS INT) AS action,
    image['accountId'] AS accountId,
    image['integrationId'] AS integrationId,
    image['productReference'] AS productReference,
    try_cast(image['acknowledge'] AS INT) AS acknowledge,
    try_cast(image['refund'] AS INT) AS refund,
    image['currency'] AS currency,
    image['merchantUrl'] AS merchantUrl,
    image['paymentToken'] AS paymentToken,
    image['transactionStatusID'] AS transactionStatusID,
    image['cnic'] AS cnic,
    image['sessionId'] AS sessionId,
    try_cast(image['isDirectPay'] AS INT) AS isDirectPay,
    try_cast(image['auto_recon_flag'] AS INT) AS auto_recon_flag,
    try_cast(image['payableAmount'] AS DECIMAL(11, 2)) AS payableAmount,
    try_cast(image['feeAmount'] AS DECIMAL(11, 2)) AS feeAmount,
    try_cast(image['feeAppliedState'] AS INT) AS feeAppliedState,
    image['orderPrefix'] AS orderPrefix,
    try_cast(image['credentials'] AS BIGINT) AS credentials,
    dbId
FROM valid_images
WHERE table_name = 'transaction'
