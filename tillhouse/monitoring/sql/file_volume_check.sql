WITH files AS (
    SELECT source_file, count(*) AS fact_rows,
           avg(count(*)) OVER (PARTITION BY split_part(source_file, '_', 3)) AS branch_mean
    FROM (FROM fact_txns QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file))
    WHERE regexp_full_match(source_file, '\d{4}_(0[1-9]|1[0-2])_[A-Za-z0-9]+_sales\.csv')
    GROUP BY source_file
)
SELECT source_file, fact_rows,
       branch_mean * sum(fact_rows) OVER peers / sum(branch_mean) OVER peers AS expected_rows,
       CASE WHEN abs(fact_rows - expected_rows) <= 3 * sqrt(expected_rows) THEN 'usual'
            WHEN fact_rows * 1.5 < expected_rows THEN 'low'
            WHEN fact_rows > expected_rows * 1.5 THEN 'high'
            ELSE 'usual'
       END AS verdict
FROM files
WINDOW peers AS (PARTITION BY source_file[:7])
