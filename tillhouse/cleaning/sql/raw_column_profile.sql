WITH frequencies AS (
    -- The added row has no row_id. It counts for nothing, but gives every column its row.
    SELECT column_name, text, count(row_id) AS n
    FROM (FROM drop_rows UNION ALL BY NAME SELECT NULL::BIGINT AS row_id)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file))))
    GROUP BY ALL
)
SELECT column_name,
       sum(if(text IS NULL, n, 0))::BIGINT AS null_values,
       sum(if(trim(text, ' ') = '', n, 0))::BIGINT AS blank_values,
       count(text) AS distinct_values,
       max(length(text))::INT AS max_length,
       any_value(text ORDER BY n DESC, text) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY column_name
