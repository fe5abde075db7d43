-- uses: decoded_lines, line_faults
SELECT line_id, batch_id, payload, coalesce(d.reason, f.reason) AS reason,
    CASE WHEN f.reason = 'bad_value' THEN bad_columns[1] END AS bad_column
FROM decoded_lines d LEFT JOIN line_faults f USING (line_id)
WHERE coalesce(d.reason, f.reason) IS NOT NULL
