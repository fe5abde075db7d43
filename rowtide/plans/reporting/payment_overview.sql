SELECT p.transactionID, p.dbId, merchantID, createdDate, status, amount, currency,
    calls.*, refunds.*, disputes.*
FROM wh_transaction p,
LATERAL (
    SELECT count(*) AS call_count, arg_max_null(ResponseCode, logId) AS last_response_code
    FROM wh_api_logs c WHERE c.dbId = p.dbId AND c.transaction_transactionID = p.transactionID
) calls,
LATERAL (
    SELECT count(*) AS refund_count,
        coalesce(sum(r.amount) FILTER (r.status = 2), 0)::DECIMAL(21, 2) AS refunded_amount
    FROM wh_refund_requests r WHERE r.dbId = p.dbId AND r.transactionId = p.transactionID
) refunds,
LATERAL (
    SELECT count(*) AS chargeback_count,
        coalesce(sum(d.amount), 0)::DECIMAL(21, 2) AS disputed_amount
    FROM wh_chargeback d WHERE d.dbId = p.dbId AND d.transactionId = p.transactionID
) disputes
