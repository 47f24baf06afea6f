SELECT sold_in::INT AS year, product_category, product_name,
       amount::DOUBLE AS revenue, units,
       rank() OVER (category ORDER BY amount DESC) AS revenue_rank,
       100 * amount / nullif(sum(amount) OVER category, 0) AS category_share_pct
FROM (
    SELECT year(txn_date) AS sold_in, product_category, product_name,
           sum(net_revenue) AS amount, sum(units_sold)::BIGINT AS units
    FROM (${priced_sales})
    WHERE is_named AND net_revenue IS NOT NULL AND product_category IS NOT NULL
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY sold_in, product_category)
QUALIFY revenue_rank <= 5
