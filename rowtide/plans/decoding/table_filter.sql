-- uses: well_formed_lines
SELECT line_id, db, table_name, seq, payload
FROM well_formed_lines
WHERE regexp_full_match(db, 'pay_(core|shard_[0-9]+)')
    AND regexp_full_match(table_name, 'transaction|refund_[a-z]+')
