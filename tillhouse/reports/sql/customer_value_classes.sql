SELECT customer_id, amount::DOUBLE AS revenue,
       row_number() OVER best AS revenue_position,
       100 * sum(amount) OVER best / sum(amount) OVER () AS cumulative_share_pct,
       CASE WHEN 100 * (sum(amount) OVER best - amount) < 80 * sum(amount) OVER () THEN 'A'
            WHEN 100 * (sum(amount) OVER best - amount) < 95 * sum(amount) OVER () THEN 'B'
            ELSE 'C'
       END AS value_class
FROM (SELECT customer_id, sum(net_revenue) AS amount FROM (${priced_sales}) GROUP BY ALL)
WHERE customer_id IS NOT NULL AND amount > 0
WINDOW best AS (ORDER BY amount DESC, customer_id)
