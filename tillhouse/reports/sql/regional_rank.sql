SELECT region, year,
       sum(net_revenue)::DOUBLE AS annual_revenue,
       sum(gross_profit)::DOUBLE AS annual_profit,
       round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin,
       count(DISTINCT salesperson_id) AS headcount,
       round(sum(revenue_cents) / nullif(headcount, 0)) / 100 AS revenue_per_head,
       rank() OVER (PARTITION BY year ORDER BY sum(net_revenue) DESC NULLS LAST) AS revenue_rank
FROM (${priced_sales})
GROUP BY region, year
ORDER BY year, revenue_rank, region
