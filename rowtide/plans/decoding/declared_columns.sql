-- The declared columns of each table, in order; the first is the key.
SELECT table_name, generate_subscripts(declared, 1) AS place,
    split_part(unnest(declared), ':', 1) AS column_name,
    split_part(unnest(declared), ':', 2) AS kind
FROM (VALUES
    ('transaction', [
        'transactionID:bigint', 'ACR:string', 'amount:money', 'codeOTP:string',
        'createdDate:time', 'mobileNo:string', 'status:int', 'transactionType:int',
        'updatedDate:time', 'userKey:string', 'merchantID:bigint', 'operatorID:bigint',
        'productID:bigint', 'transactionPeriod:string', 'processed:int', 'action:int',
        'accountId:string', 'integrationId:string', 'productReference:string',
        'acknowledge:int', 'refund:int', 'currency:string', 'merchantUrl:string',
        'paymentToken:string', 'transactionStatusID:string', 'cnic:string', 'sessionId:string',
        'isDirectPay:int', 'auto_recon_flag:int', 'payableAmount:money', 'feeAmount:money',
        'feeAppliedState:int', 'orderPrefix:string', 'credentials:bigint']),
    ('api_logs', [
        'logId:bigint', 'action:int', 'createdDate:time', 'platform:int',
        'transaction_transactionID:bigint', 'comments:string', 'recursion_recursionID:bigint',
        'ResponseCode:string', 'Response:string']),
    ('chargeback', [
        'chargebackId:bigint', 'merchantId:bigint', 'operatorId:bigint', 'transactionId:bigint',
        'amount:money', 'createdDate:time', 'updatedDate:time', 'status:string',
        'remarks:string', 'refundMode:int', 'approvalExpiry:time', 'operatorComments:string',
        'merchantComments:string', 'operatorfile:string', 'merchantfile:string']),
    ('refund_requests', [
        'id:bigint', 'mobileNo:string', 'transactionId:bigint', 'referenceNumber:string',
        'status:int', 'createdDate:time', 'cnic:string', 'amount:money', 'payment_ids:string',
        'isPartial:int', 'updatedDate:time', 'merchantId:bigint', 'operatorId:bigint',
        'payableAmount:money', 'chargedAmount:money', 'payableRefund:money', 'feeAmount:money',
        'feeAppliedState:int', 'mode:string', 'refundUserKey:string', 'chargebackId:bigint',
        'isManualRefund:int', 'userKey:string', 'currency:string'])
) AS tables(table_name, declared)
