WITH years AS (
    SELECT product_category, year,
           sum(revenue_cents) AS cents,
           sum(gross_profit)::DOUBLE AS profit,
           round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin,
           lag(sum(revenue_cents)) OVER (PARTITION BY product_category ORDER BY year) AS previous
    FROM (${priced_sales})
    GROUP BY product_category, year
)
SELECT product_category, year, cents / 100 AS revenue, profit, avg_margin,
       previous / 100 AS prev_year_revenue,
       round(1000 * (cents - previous) / nullif(previous, 0)) / 10 AS yoy_growth_pct
FROM years
ORDER BY product_category, year
