SELECT customer_segment,
       count(*) AS sale_rows,
       count(DISTINCT customer_id) AS unique_customers,
       sum(net_revenue)::DOUBLE AS revenue,
       100 * count(*) / sum(count(*)) OVER () AS row_share_pct,
       100 * sum(net_revenue) / nullif(sum(sum(net_revenue)) OVER (), 0) AS revenue_share_pct
FROM (${priced_sales})
GROUP BY customer_segment
