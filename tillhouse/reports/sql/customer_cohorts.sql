WITH purchases AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (${priced_sales})
    WHERE NOT return_flag AND customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       100 * active_customers / cohort_size AS retention_pct,
       sum(net_revenue)::DOUBLE AS revenue
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
