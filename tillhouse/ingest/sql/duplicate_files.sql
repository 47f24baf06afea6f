WITH contents AS (
    SELECT file_name, arg_min(line, line_no) AS header,
           list(line ORDER BY line) FILTER (line_no > first_no AND trim(line, ' ') != '') AS body
    FROM (SELECT *, min(line_no) OVER (PARTITION BY file_name) AS first_no FROM drop_lines)
    GROUP BY file_name
)
SELECT file_name, len(body) AS data_lines,
       first(file_name) OVER (alike ORDER BY modified_at, file_name) AS original_file,
       count(*) OVER alike AS copies,
       file_name != original_file AS is_duplicate
FROM contents JOIN drop_files USING (file_name)
WHERE len(body) > 0
WINDOW alike AS (PARTITION BY header, body)
