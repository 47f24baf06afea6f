SELECT product_category, customer_segment, count(*) AS sale_rows,
       if(count(DISTINCT discount_pct) > 1, regr_slope(units_sold, discount_pct), NULL) AS slope,
       avg(units_sold) - slope * avg(discount_pct) AS intercept,
       if(slope IS NOT NULL AND count(DISTINCT units_sold) > 1,
          corr(units_sold, discount_pct) ^ 2, NULL) AS r_squared
FROM (${priced_sales})
WHERE NOT return_flag AND discount_pct IS NOT NULL AND units_sold IS NOT NULL
GROUP BY product_category, customer_segment
