SELECT transaction_id, count(*) AS fact_rows,
       count(DISTINCT source_file) AS files,
       count(DISTINCT (txn_date, customer_id, units_sold, net_revenue, return_flag)) AS versions,
       first(source_file ORDER BY loaded_at, source_file) AS first_file,
       last(source_file ORDER BY loaded_at, source_file) AS last_file
FROM fact_txns
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
