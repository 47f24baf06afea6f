SELECT product_category, region,
       count(*) AS total_transactions,
       count(*) FILTER (return_flag) AS returns,
       round(10000 * count(*) FILTER (return_flag) / count(*)) / 100 AS return_rate_pct,
       sum(if(return_flag, abs(revenue_cents), 0)) / 100 AS revenue_lost_to_returns
FROM (${priced_sales})
GROUP BY ALL
ORDER BY return_rate_pct DESC, product_category, region
