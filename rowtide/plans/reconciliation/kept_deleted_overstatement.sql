-- uses: merged_payments
SELECT merchantID, currency, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(21, 2) AS amount_total,
    count(*) FILTER (sub = 0) AS ghost_count,
    coalesce(sum(amount) FILTER (sub = 0), 0)::DECIMAL(21, 2) AS ghost_amount
FROM merged_payments
GROUP BY ALL
HAVING ghost_count > 0
