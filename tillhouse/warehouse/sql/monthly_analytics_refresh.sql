SELECT year, month, yearmonth, region, product_category, customer_segment,
       count(DISTINCT transaction_id) AS total_transactions,
       sum(units_sold)::BIGINT AS total_units,
       sum(gross_revenue)::DOUBLE AS total_gross_revenue,
       sum(discount_amount)::DOUBLE AS total_discount,
       sum(net_revenue)::DOUBLE AS total_net_revenue,
       sum(gross_profit)::DOUBLE AS total_profit,
       round(sum(profit_margin_pct) * 100 / count(profit_margin_pct)) / 100 AS avg_margin_pct,
       count(*) FILTER (return_flag) AS return_count,
       count(DISTINCT salesperson_id) AS active_salespeople
FROM fact_txns
WHERE unit_price > 0
GROUP BY ALL
