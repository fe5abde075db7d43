SELECT dbId, seq, sub, row_kind, chargebackId AS dispute_id, merchantId AS merchant_id,
    operatorId AS operator_id, transactionId AS payment_id, amount AS disputed_amount,
    createdDate AS opened_at, updatedDate AS changed_at, status AS dispute_status
FROM chargeback_changes
