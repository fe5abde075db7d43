-- uses: merged_payments
WITH sides AS (
    SELECT createdDate, currency, status, amount, false AS is_after FROM wh_transaction
    UNION ALL
    SELECT createdDate, currency, status, amount, true FROM merged_payments
)
SELECT createdDate::DATE AS created_day, currency, status,
    count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after,
    coalesce(sum(amount) FILTER (NOT is_after), 0)::DECIMAL(21, 2) AS amount_before,
    coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(21, 2) AS amount_after
FROM sides
GROUP BY ALL
HAVING count_before <> count_after OR amount_before <> amount_after
