SELECT * FROM (${run_log_view})
ORDER BY run_timestamp DESC, log_id DESC
LIMIT 5
