WITH attempts AS (
    SELECT *, status != 'SUCCESS' AS failed,
           row_number() OVER own AS turn,
           lead(run_timestamp) OVER own AS next_at
    FROM run_log
    WINDOW own AS (PARTITION BY source_file ORDER BY run_timestamp, log_id)
), failures AS (
    SELECT *, turn - row_number() OVER (PARTITION BY source_file ORDER BY turn) AS spell
    FROM attempts
    WHERE failed
)
SELECT first(log_id ORDER BY turn) AS first_log_id, source_file,
       min(run_timestamp) AS started_at,
       count(*) AS failed_attempts,
       last(error_message ORDER BY turn) AS last_error,
       last(next_at ORDER BY turn) AS recovered_at,
       date_diff('second', started_at, recovered_at) AS seconds_to_recover
FROM failures
GROUP BY source_file, spell
