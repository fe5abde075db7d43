-- Each refund's latest change row, or else its warehouse row, and how many change rows it has.
SELECT * EXCLUDE (row_kind, committed_at), count(seq) OVER (PARTITION BY id, dbId) AS rows_applied
FROM (FROM wh_refund_requests UNION ALL BY NAME FROM refund_changes)
QUALIFY row_number() OVER (PARTITION BY id, dbId ORDER BY seq DESC NULLS LAST, sub DESC) = 1
