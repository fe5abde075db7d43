SELECT DISTINCT * FROM api_log_changes
