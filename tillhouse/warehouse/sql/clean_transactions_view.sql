SELECT * EXCLUDE (cost_per_unit, revenue_cents, margin_cents, target_cents, month_start, is_named)
         REPLACE (
             coalesce(product_name, product_category || ' - Unknown') AS product_name,
             try_cast(units_sold AS INT) AS units_sold
         )
FROM (${priced_sales})
