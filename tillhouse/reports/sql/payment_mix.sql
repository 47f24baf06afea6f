SELECT month_start, customer_segment, payment_method, count(*) AS sale_rows,
       sum(net_revenue)::DOUBLE AS revenue,
       100 * sum(revenue_cents) / nullif(
           sum(sum(revenue_cents)) OVER (PARTITION BY month_start, customer_segment), 0
       ) AS revenue_share_pct,
       100 * count(*) FILTER (return_flag) / count(*) AS return_rate_pct
FROM (${priced_sales})
GROUP BY month_start, customer_segment, payment_method
