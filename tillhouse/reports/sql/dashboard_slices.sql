SELECT coalesce(nullif(concat_ws(',',
           if(grouping(year) = 0, 'year', NULL),
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(product_category) = 0, 'product_category', NULL),
           if(grouping(customer_segment) = 0, 'customer_segment', NULL)
       ), ''), 'all') AS sliced_by,
       year, region, product_category, customer_segment,
       sum(net_revenue)::DOUBLE AS revenue,
       sum(gross_profit)::DOUBLE AS profit,
       count(DISTINCT transaction_id) AS orders,
       count(DISTINCT customer_id) AS unique_customers
FROM (${priced_sales})
GROUP BY CUBE (year, region, product_category, customer_segment)
HAVING count(*) > 0
