SELECT dbId, row_number() OVER (PARTITION BY dbId ORDER BY seq DESC, sub DESC) AS undo_no,
    CASE row_kind WHEN '+I' THEN '-D' WHEN '-D' THEN '+I' WHEN '+U' THEN '-U' ELSE '+U' END
        AS undo_kind,
    * EXCLUDE (row_kind, dbId, committed_at)
FROM (SELECT DISTINCT * FROM refund_changes WHERE committed_at > '2024-05-15')
