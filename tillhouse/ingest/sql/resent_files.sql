SELECT file_name, size_bytes, modified_at, max(loaded_at) AS last_loaded_at, count(*) AS fact_rows
FROM drop_files JOIN fact_txns ON source_file = file_name
WHERE ends_with(file_name, '.csv')
GROUP BY file_name, size_bytes, modified_at
HAVING modified_at > last_loaded_at
