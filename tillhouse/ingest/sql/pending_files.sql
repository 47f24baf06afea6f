SELECT file_name, row_number() OVER (ORDER BY file_name) AS queue_position, size_bytes,
       coalesce(attempts, 0) AS earlier_attempts, last_status
FROM drop_files LEFT JOIN (${latest_attempts}) ON source_file = file_name
WHERE ends_with(file_name, '.csv') AND file_name NOT IN (SELECT source_file FROM fact_txns)
