-- uses: well_formed_lines
SELECT line_id, db, table_name, seq, op,
    list_sort([
        {name: e.key, value: e.value} FOR e IN map_entries(old_fields) IF e.value IS NOT NULL
    ]) AS old_image,
    list_sort([
        {name: e.key, value: e.value} FOR e IN map_entries(new_fields) IF e.value IS NOT NULL
    ]) AS new_image
FROM well_formed_lines
