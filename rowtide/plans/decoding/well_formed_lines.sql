-- The lines with a complete envelope.
-- uses: decoded_lines
SELECT * EXCLUDE (is_object, reason) FROM decoded_lines WHERE reason IS NULL
