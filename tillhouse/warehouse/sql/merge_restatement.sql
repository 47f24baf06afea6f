WITH merged AS MATERIALIZED (FROM (${merge_corrections}) WHERE merge_action != 'kept'),
changes AS (
    SELECT txn_date, net_revenue, merge_action FROM merged
    UNION ALL
    SELECT txn_date, -net_revenue, 'replaced'
    FROM fact_txns SEMI JOIN merged USING (transaction_id)
    WHERE unit_price > 0
)
SELECT date_trunc('month', txn_date)::DATE AS month_start,
       count(*) FILTER (merge_action = 'replaced') AS rows_removed,
       count(*) FILTER (merge_action != 'replaced') AS rows_added,
       coalesce(sum(net_revenue), 0)::DOUBLE AS revenue_change
FROM changes
GROUP BY ALL
