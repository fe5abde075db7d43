-- The warehouse's payments, with a null seq and sub, and all their change rows.
SELECT * FROM wh_transaction UNION ALL BY NAME SELECT * EXCLUDE (row_kind) FROM transaction_changes
