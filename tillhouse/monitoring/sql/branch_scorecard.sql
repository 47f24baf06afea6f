WITH attempts AS (
    SELECT *, status = 'SUCCESS' AS ok,
           ok AND row_number() OVER (own ORDER BY run_timestamp, log_id) = 1 AS is_first,
           ok AND row_number() OVER (own ORDER BY run_timestamp DESC, log_id DESC) = 1 AS is_last,
           run_timestamp::DATE - last_day(try_strptime(source_file[:7], '%Y_%m')) AS days
    FROM run_log
    WHERE regexp_full_match(source_file, '\d{4}_(0[1-9]|1[0-2])_[A-Za-z0-9]+_sales\.csv')
    WINDOW own AS (PARTITION BY source_file, status)
)
SELECT split_part(source_file, '_', 3) AS branch,
       count(DISTINCT source_file) AS files,
       files - count(*) FILTER (is_first) AS files_never_loaded,
       count(*) FILTER (NOT ok) AS failed_attempts,
       100 * sum(rows_rejected) FILTER (is_last) / nullif(sum(rows_raw) FILTER (is_last), 0)
           AS rejection_rate_pct,
       avg(days) FILTER (is_first) AS avg_days_to_load,
       max(days::INT) FILTER (is_first) AS max_days_to_load
FROM attempts
GROUP BY branch
