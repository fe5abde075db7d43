-- uses: merged_refunds
SELECT * EXCLUDE (seq, sub) FROM merged_refunds
