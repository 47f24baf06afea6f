SELECT source_file,
       count(DISTINCT loaded_at) AS loads,
       max(loaded_at) AS kept_loaded_at,
       count(*) AS rows_before,
       count(*) FILTER (is_kept) AS rows_after,
       sum(net_revenue)::DOUBLE AS revenue_before,
       (sum(net_revenue) FILTER (is_kept))::DOUBLE AS revenue_after
FROM (
    SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY source_file) AS is_kept FROM fact_txns
)
GROUP BY source_file
