-- uses: merged_chargebacks
SELECT * EXCLUDE (seq, sub, committed_at), sub IS NOT DISTINCT FROM 0 AS is_deleted,
    CASE WHEN sub = 0 THEN committed_at END AS deleted_at, seq AS last_seq
FROM merged_chargebacks
