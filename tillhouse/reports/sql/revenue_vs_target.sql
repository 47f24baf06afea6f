WITH months AS (
    SELECT year, month, yearmonth,
           sum(revenue_cents) AS cents,
           sum(target_cents) * count(DISTINCT salesperson_id) AS target,
           nullif(count(target_cents), 0) AS n,
           lag(sum(revenue_cents)) OVER (ORDER BY year, month, yearmonth) AS previous
    FROM (${priced_sales})
    WHERE NOT return_flag
    GROUP BY year, month, yearmonth
)
SELECT year, month, yearmonth,
       cents / 100 AS revenue,
       round(target / n) / 100 AS total_target,
       round(1000 * cents * n / nullif(target, 0)) / 10 AS target_ach_pct,
       previous / 100 AS prev_month_revenue,
       round(1000 * (cents - previous) / nullif(previous, 0)) / 10 AS mom_growth_pct
FROM months
ORDER BY year, month, yearmonth
