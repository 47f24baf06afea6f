WITH files AS (
    SELECT source_file,
           count(loaded_at) AS fact_rows,
           count(DISTINCT loaded_at) AS loads,
           last(rows_clean ORDER BY run_timestamp, log_id) FILTER (status = 'SUCCESS')
               AS logged_rows
    FROM (FROM fact_txns UNION ALL BY NAME FROM run_log)
    GROUP BY source_file
)
SELECT *, fact_rows - logged_rows AS difference,
       CASE WHEN logged_rows IS NULL THEN if(fact_rows > 0, 'unlogged', 'never_loaded')
            ELSE ['short', 'match', 'excess'][sign(difference) + 2]
       END AS verdict
FROM files
