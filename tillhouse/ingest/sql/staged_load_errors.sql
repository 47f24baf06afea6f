SELECT file_name, line_no,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN misfit.kind = 'text' THEN 'too_long'
            ELSE 'bad_value'
       END AS error_kind,
       misfit.name AS column_name, misfit.text AS bad_value, line
FROM (${checked_stage_lines})
WHERE is_error
