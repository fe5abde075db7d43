-- uses: well_formed_lines
SELECT line_id, db, table_name, seq, op, dbId FROM well_formed_lines JOIN source_dbs USING (db)
