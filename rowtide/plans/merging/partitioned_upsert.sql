-- uses: merged_payments
WITH sides AS (
    SELECT w.createdDate, false AS is_after, NULL AS amount, m.seq
    FROM wh_transaction w JOIN merged_payments m USING (transactionID, dbId)
    UNION ALL
    SELECT createdDate, true, amount, seq FROM merged_payments
)
SELECT createdDate::DATE AS created_day, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(amount), 0)::DECIMAL(21, 2) AS amount_after, count(seq) > 0 AS touched
FROM sides
GROUP BY ALL
