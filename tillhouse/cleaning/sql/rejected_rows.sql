SELECT row_id, raw.source_file, reject_reason, raw.* EXCLUDE (row_id, source_file)
FROM drop_rows AS raw JOIN (${screened_rows}) USING (row_id)
WHERE reject_reason IS NOT NULL
