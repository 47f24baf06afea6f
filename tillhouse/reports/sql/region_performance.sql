SELECT region,
       sum(net_revenue)::DOUBLE AS revenue,
       sum(gross_profit)::DOUBLE AS profit,
       avg(profit_margin_pct) AS avg_margin,
       count(DISTINCT transaction_id) AS orders,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT salesperson_id) AS headcount,
       100 * sum(net_revenue) / nullif(sum(sum(net_revenue)) OVER (), 0) AS revenue_share_pct
FROM (${priced_sales})
GROUP BY region
