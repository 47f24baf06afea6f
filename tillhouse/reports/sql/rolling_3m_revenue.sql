SELECT region, year, month, yearmonth,
       cents / 100 AS monthly_revenue,
       round(sum(cents) OVER latest / count(cents) OVER latest) / 100 AS rolling_3m_avg
FROM (
    SELECT region, year, month, yearmonth, sum(revenue_cents) AS cents
    FROM (${priced_sales})
    GROUP BY ALL
)
WINDOW latest AS (PARTITION BY region ORDER BY year, month, yearmonth ROWS 2 PRECEDING)
ORDER BY region, year, month, yearmonth
