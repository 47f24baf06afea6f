WITH people AS (
    SELECT salesperson_id, salesperson_name, region,
           sum(revenue_cents) AS cents,
           12 * sum(target_cents) / count(target_cents) AS target,
           1000 * cents * count(target_cents) / nullif(12 * sum(target_cents), 0) AS per_mille,
           round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin,
           count(DISTINCT customer_id) AS unique_customers
    FROM (${priced_sales})
    WHERE year = 2024
    GROUP BY salesperson_id, salesperson_name, region
)
SELECT rank() OVER (ORDER BY cents DESC NULLS LAST) AS revenue_rank,
       salesperson_id, salesperson_name, region,
       cents / 100 AS annual_revenue,
       round(target) / 100 AS annual_target,
       round(per_mille) / 10 AS target_ach_pct,
       avg_margin, unique_customers,
       CASE WHEN per_mille >= 1000 THEN 'On Target'
            WHEN per_mille >= 800 THEN 'Near Target'
            ELSE 'Below Target'
       END AS performance_band
FROM people
ORDER BY revenue_rank, salesperson_id, salesperson_name, region
