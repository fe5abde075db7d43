WITH days AS (
    SELECT unnest(generate_series(
        min(committed_at)::DATE, max(committed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM chargeback_changes
), states AS (
    SELECT * FROM days
    JOIN (FROM wh_chargeback UNION ALL BY NAME FROM chargeback_changes)
        ON coalesce(committed_at::DATE, DATE '-infinity') <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, chargebackId, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
)
SELECT day, dbId, count(*) AS open_count, coalesce(sum(amount), 0)::DECIMAL(21, 2) AS open_amount,
    count(*) FILTER (approvalExpiry::DATE < day) AS overdue_count
FROM states
WHERE sub IS DISTINCT FROM 0
    AND translate(trim(status, ' '), 'openrviw', 'OPENRVIW') IN ('OPEN', 'REVIEW')
GROUP BY ALL
