SELECT source_file, status AS last_status, count(*) OVER own AS attempts
FROM run_log
WINDOW own AS (PARTITION BY source_file)
QUALIFY row_number() OVER (own ORDER BY run_timestamp DESC, log_id DESC) = 1
