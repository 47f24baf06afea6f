SELECT yearmonth, year, month, customer_segment,
       sum(net_revenue)::DOUBLE AS revenue,
       round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin,
       count(DISTINCT customer_id) AS unique_customers,
       round(sum(revenue_cents) / nullif(count(DISTINCT transaction_id), 0)) / 100
           AS avg_transaction_value
FROM (${priced_sales})
GROUP BY ALL
ORDER BY year, month, customer_segment, yearmonth
