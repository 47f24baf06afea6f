SELECT count(*) AS total_runs,
       count(*) FILTER (status = 'SUCCESS') AS successful_runs,
       total_runs - successful_runs AS failed_runs,
       100 * successful_runs / nullif(total_runs, 0) AS success_rate_pct,
       count(DISTINCT source_file) AS files_seen,
       coalesce(sum(rows_clean), 0)::BIGINT AS rows_loaded,
       coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
       100 * sum(rows_rejected) / nullif(sum(rows_raw), 0) AS rejection_rate_pct,
       max(run_timestamp) AS last_run_at
FROM run_log
