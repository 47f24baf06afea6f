SELECT product_category,
       sum(net_revenue)::DOUBLE AS revenue,
       sum(gross_profit)::DOUBLE AS profit,
       sum(discount_amount)::DOUBLE AS total_discount,
       sum(units_sold)::BIGINT AS units,
       avg(profit_margin_pct) AS avg_margin,
       100 * sum(net_revenue) / nullif(sum(sum(net_revenue)) OVER (), 0) AS revenue_share_pct,
       100 * sum(gross_profit) / nullif(sum(sum(gross_profit)) OVER (), 0) AS profit_share_pct
FROM (${priced_sales})
GROUP BY product_category
