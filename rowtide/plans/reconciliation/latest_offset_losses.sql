-- uses: valid_images
SELECT dbId, table_name, row_key, count(DISTINCT seq) FILTER (seq <= start_seq) AS skipped_changes,
    max(seq) FILTER (seq <= start_seq) AS last_skipped_seq, bool_or(seq > start_seq) AS healed
FROM valid_images
GROUP BY ALL
HAVING skipped_changes > 0
