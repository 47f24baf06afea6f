SELECT customer_id,
       (max(max(txn_date)) OVER () - max(txn_date))::INT AS recency_days,
       count(*) AS sale_rows,
       count(DISTINCT transaction_id) AS orders,
       coalesce(sum(net_revenue), 0) AS amount
FROM (${priced_sales})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
