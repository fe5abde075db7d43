-- The exported payments of the databases that have an export position.
SELECT d.* FROM transaction_dump d JOIN source_dbs USING (dbId) WHERE dump_seq IS NOT NULL
