SELECT 'fact_txns' AS object_name, 27 AS column_count, count(*) AS row_count FROM fact_txns
UNION ALL SELECT 'run_log', 8, count(*) FROM run_log
UNION ALL SELECT 'clean_transactions_view', 26, count(*) FROM (${clean_transactions_view})
UNION ALL SELECT 'monthly_summary', 9, count(*) FROM (${monthly_summary})
UNION ALL SELECT 'salesperson_performance', 15, count(*) FROM (${salesperson_performance})
UNION ALL SELECT 'run_log_view', 10, count(*) FROM (${run_log_view})
