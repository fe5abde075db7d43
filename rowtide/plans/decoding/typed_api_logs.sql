-- The images of the valid api_logs lines, in their declared types.
-- uses: valid_images
SELECT line_id, sub, seq, op, batch_id, db, start_seq,
    try_cast(image['logId'] AS BIGINT) AS logId,
    try_cast(image['action'] AS INT) AS action,
    try_cast(left(image['createdDate'], 19) AS TIMESTAMP) AT TIME ZONE 'UTC'
        AT TIME ZONE if(image['createdDate'] LIKE '%Z', 'Asia/Karachi', 'UTC') AS createdDate,
    try_cast(image['platform'] AS INT) AS platform,
    try_cast(image['transaction_transactionID'] AS BIGINT) AS transaction_transactionID,
    image['comments'] AS comments,
    try_cast(image['recursion_recursionID'] AS BIGINT) AS recursion_recursionID,
    image['ResponseCode'] AS ResponseCode,
    image['Response'] AS Response,
    dbId
FROM valid_images
WHERE table_name = 'api_logs'
