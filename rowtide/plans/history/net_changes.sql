WITH images AS (
    SELECT id, dbId, seq, sub,
        struct_pack(*COLUMNS(* EXCLUDE (seq, sub, row_kind, dbId, committed_at))) AS image
    FROM refund_changes
), ends AS (
    SELECT dbId, first(sub ORDER BY seq, sub) = 0 AS existed,
        last(sub ORDER BY seq, sub) = 1 AS remains,
        first(image ORDER BY seq, sub) AS first_image, last(image ORDER BY seq, sub) AS last_image,
        min(seq) AS first_seq, max(seq) AS last_seq, count(DISTINCT seq) AS change_count
    FROM images
    GROUP BY id, dbId
)
SELECT unnest(if(remains, last_image, first_image)), dbId,
    CASE WHEN NOT existed THEN 'c' WHEN NOT remains THEN 'd' ELSE 'u' END AS op,
    first_seq, last_seq, change_count
FROM ends
WHERE existed <> remains OR (existed AND first_image IS DISTINCT FROM last_image)
