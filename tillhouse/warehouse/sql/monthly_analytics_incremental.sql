SELECT *,
       yearmonth IN (
           SELECT yearmonth FROM fact_txns WHERE unit_price > 0 AND loaded_at >= '2024-07-01'
       ) AS refreshed
FROM (${monthly_analytics_refresh})
