SELECT status, count(*) AS runs,
       100 * count(*) / sum(count(*)) OVER () AS run_share_pct,
       count(DISTINCT source_file) AS files,
       count(DISTINCT source_file) FILTER (status = last_status) AS current_files,
       sum(rows_raw)::BIGINT AS rows_raw,
       sum(rows_clean)::BIGINT AS rows_clean,
       sum(rows_rejected)::BIGINT AS rows_rejected
FROM run_log JOIN (${latest_attempts}) USING (source_file)
GROUP BY status
