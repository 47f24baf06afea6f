SELECT discount_pct,
       count(*) AS transaction_count,
       sum(net_revenue)::DOUBLE AS total_revenue,
       sum(discount_amount)::DOUBLE AS revenue_sacrificed,
       round(sum(margin_cents) / count(margin_cents)) / 100 AS avg_margin,
       round(sum(discount_amount) * 1000000 / nullif(sum(gross_revenue) * 100, 0)) / 100
           AS effective_discount_rate
FROM (${priced_sales})
WHERE NOT return_flag
GROUP BY discount_pct
ORDER BY discount_pct
