-- The declared columns of each call's latest change row.
SELECT * EXCLUDE (seq, sub, row_kind, dbId, committed_at), dbId FROM api_log_changes
QUALIFY row_number() OVER (PARTITION BY logId, dbId ORDER BY seq DESC, sub DESC) = 1
