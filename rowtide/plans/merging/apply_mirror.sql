-- uses: merged_payments
SELECT * EXCLUDE (seq, sub) FROM merged_payments WHERE sub IS DISTINCT FROM 0
