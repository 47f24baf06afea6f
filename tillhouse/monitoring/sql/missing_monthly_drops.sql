WITH delivered AS (
    SELECT DISTINCT source_file, split_part(source_file, '_', 3) AS branch,
           try_strptime(source_file[:7], '%Y_%m') AS month_start
    FROM fact_txns
    WHERE regexp_full_match(source_file, '\d{4}_(0[1-9]|1[0-2])_[A-Za-z0-9]+_sales\.csv')
), expected AS (
    SELECT branch, unnest(generate_series(
               min(month_start), (SELECT max(month_start) FROM delivered), INTERVAL 1 MONTH
           ))::DATE AS month_start
    FROM delivered
    GROUP BY branch
)
SELECT branch, month_start, coalesce(attempts, 0) AS attempts, last_status
FROM (
    SELECT *, strftime(month_start, '%Y_%m_') || branch || '_sales.csv' AS source_file FROM expected
)
LEFT JOIN (${latest_attempts}) USING (source_file)
WHERE source_file NOT IN (SELECT source_file FROM delivered)
