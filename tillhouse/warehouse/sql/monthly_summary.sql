SELECT year, month, yearmonth,
       sum(revenue_cents) / 100 AS total_revenue,
       sum(gross_profit)::DOUBLE AS total_profit,
       sum(units_sold)::BIGINT AS total_units,
       count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin
FROM (${priced_sales})
GROUP BY ALL
