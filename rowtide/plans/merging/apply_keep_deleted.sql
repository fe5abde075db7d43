-- uses: merged_payments
SELECT * EXCLUDE (seq, sub) FROM merged_payments
