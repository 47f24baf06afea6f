SELECT file_name,
       CASE WHEN rows_error = 0 THEN 'LOADED'
            WHEN rows_error = rows_parsed THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED'
       END AS load_status,
       rows_parsed, rows_parsed - rows_error AS rows_loaded, rows_error, first_error_line
FROM (
    SELECT file_name, count(line_no) AS rows_parsed, count(*) FILTER (is_error) AS rows_error,
           min(line_no) FILTER (is_error) AS first_error_line
    FROM (SELECT DISTINCT file_name FROM stage_lines)
    LEFT JOIN (${checked_stage_lines}) USING (file_name)
    GROUP BY file_name
)
