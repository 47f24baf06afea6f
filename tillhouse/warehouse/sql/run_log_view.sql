SELECT log_id, run_timestamp, source_file, rows_raw, rows_clean, rows_rejected,
       round(10000 * rows_rejected::HUGEINT / nullif(rows_raw, 0)) / 100 AS rejection_rate_pct,
       status, error_message,
       (tick - lag(tick) OVER (ORDER BY run_timestamp, log_id))::BIGINT AS seconds_since_last_run
FROM (SELECT *, epoch(date_trunc('second', run_timestamp)) AS tick FROM run_log)
