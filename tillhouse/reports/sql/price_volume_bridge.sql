WITH products AS (
    SELECT product_category, product_name, year(txn_date) AS sold_in,
           sum(net_revenue) AS r, sum(units_sold) AS q, r / q AS p
    FROM (${priced_sales})
    WHERE NOT return_flag AND net_revenue IS NOT NULL AND units_sold != 0
    GROUP BY product_category, product_name, sold_in
)
SELECT coalesce(now.product_category, base.product_category) AS product_category,
       coalesce(now.sold_in, base.sold_in + 1)::INT AS year,
       sum(now.r)::DOUBLE AS revenue,
       sum(base.r)::DOUBLE AS prev_revenue,
       coalesce(sum((now.q - base.q) * base.p), 0) AS volume_effect,
       coalesce(sum((now.p - base.p) * now.q), 0) AS price_effect,
       (coalesce(sum(now.r) FILTER (base.r IS NULL), 0)
        - coalesce(sum(base.r) FILTER (now.r IS NULL), 0))::DOUBLE AS range_effect
FROM products AS now
FULL JOIN products AS base
    ON now.product_category IS NOT DISTINCT FROM base.product_category
   AND now.product_name IS NOT DISTINCT FROM base.product_name
   AND now.sold_in = base.sold_in + 1
GROUP BY 1, 2
HAVING count(now.r) > 0 AND count(base.r) > 0
