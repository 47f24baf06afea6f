WITH incoming AS (
    FROM (${clean_rows})
    QUALIFY transaction_id IS NULL OR row_id = max(row_id) OVER (PARTITION BY transaction_id)
)
SELECT transaction_id, txn_date, customer_id, units_sold, net_revenue, return_flag, source_file,
       if(transaction_id IN (SELECT transaction_id FROM fact_txns), 'updated', 'inserted')
           AS merge_action
FROM incoming
UNION ALL
SELECT transaction_id, txn_date, customer_id, units_sold, net_revenue, return_flag, source_file,
       'kept'
FROM fact_txns ANTI JOIN incoming USING (transaction_id)
