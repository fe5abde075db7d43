-- uses: typed_transaction
SELECT * EXCLUDE (batch_id, db, start_seq) FROM typed_transaction WHERE dbId IS NOT NULL
