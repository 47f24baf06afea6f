SELECT sum(net_revenue)::DOUBLE AS total_revenue,
       sum(gross_revenue)::DOUBLE AS total_gross_revenue,
       sum(discount_amount)::DOUBLE AS total_discount,
       sum(gross_profit)::DOUBLE AS total_profit,
       count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       total_revenue / nullif(total_orders, 0) AS avg_order_value,
       total_revenue / nullif(unique_customers, 0) AS revenue_per_customer,
       avg(profit_margin_pct) AS avg_margin,
       100 * total_profit / nullif(total_revenue, 0) AS profit_pct
FROM (${priced_sales})
