SELECT * REPLACE (round(target_achievement_pct) / 10 AS target_achievement_pct),
       CASE WHEN months.target_achievement_pct >= 1000 THEN 'On Target'
            WHEN months.target_achievement_pct >= 800 THEN 'Near Target'
            ELSE 'Below Target'
       END AS performance_band
FROM (
    -- Achievement is in tenths of a percent here.
    SELECT year, month, yearmonth, region, salesperson_id, salesperson_name,
           sum(revenue_cents) / 100 AS total_revenue,
           avg(target_cents) / 100 AS monthly_target,
           1000 * sum(revenue_cents) * count(target_cents) / nullif(sum(target_cents), 0)
               AS target_achievement_pct,
           sum(gross_profit)::DOUBLE AS total_profit,
           round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin,
           count(DISTINCT transaction_id) AS total_transactions,
           count(DISTINCT customer_id) AS unique_customers,
           count(*) FILTER (return_flag) AS return_count
    FROM (${priced_sales})
    GROUP BY ALL
) AS months
