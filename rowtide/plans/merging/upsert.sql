-- uses: latest_api_logs
SELECT *, 'inserted' AS outcome FROM latest_api_logs ANTI JOIN wh_api_logs USING (logId, dbId)
UNION ALL
SELECT *, 'untouched' FROM wh_api_logs ANTI JOIN latest_api_logs USING (logId, dbId)
UNION ALL
SELECT *, 'unchanged' FROM (FROM latest_api_logs INTERSECT FROM wh_api_logs)
UNION ALL
SELECT *, 'updated'
FROM (FROM latest_api_logs EXCEPT FROM wh_api_logs) SEMI JOIN wh_api_logs USING (logId, dbId)
