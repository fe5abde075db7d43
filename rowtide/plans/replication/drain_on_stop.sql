-- uses: latest_api_logs
SELECT * FROM latest_api_logs
