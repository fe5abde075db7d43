-- uses: apply_keep_deleted
SELECT * FROM apply_keep_deleted
