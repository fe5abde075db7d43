-- uses: apply_mirror
SELECT merchantID, currency, count(*) AS paid_count,
    coalesce(sum(amount), 0)::DECIMAL(21, 2) AS paid_amount,
    coalesce(sum(feeAmount), 0)::DECIMAL(21, 2) AS fee_amount
FROM apply_mirror
WHERE status = 2
GROUP BY ALL
