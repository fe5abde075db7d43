-- uses: replica_at_export, payment_export
WITH sides AS (
    SELECT dbId, createdDate, currency, amount, true AS in_source FROM payment_export
    UNION ALL
    SELECT dbId, createdDate, currency, amount, false
    FROM replica_at_export WHERE sub IS DISTINCT FROM 0
)
SELECT dbId, createdDate::DATE AS created_day, currency,
    count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS replica_rows,
    coalesce(sum(amount) FILTER (in_source), 0)::DECIMAL(21, 2) AS source_amount,
    coalesce(sum(amount) FILTER (NOT in_source), 0)::DECIMAL(21, 2) AS replica_amount,
    source_rows = replica_rows AND source_amount = replica_amount AS balanced
FROM sides
GROUP BY dbId, created_day, currency
