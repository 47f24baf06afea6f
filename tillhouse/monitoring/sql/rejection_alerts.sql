SELECT log_id, source_file, run_timestamp,
       100 * rows_rejected::HUGEINT / rows_raw AS rejection_rate_pct,
       100 * sum(rows_rejected) OVER before / sum(rows_raw) OVER before AS baseline_pct,
       count(*) OVER before AS baseline_runs
FROM run_log
WHERE status = 'SUCCESS' AND rows_raw > 0
WINDOW before AS (
    ORDER BY run_timestamp::DATE - DATE '1970-01-01' RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING
)
QUALIFY rows_rejected * sum(rows_raw) OVER before > 3 * sum(rows_rejected) OVER before * rows_raw
