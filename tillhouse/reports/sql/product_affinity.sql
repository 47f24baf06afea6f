WITH bought AS (
    SELECT customer_id, product_name, count(*) OVER (PARTITION BY product_name) AS buyers
    FROM (${priced_sales})
    WHERE NOT return_flag AND is_named AND customer_id IS NOT NULL
    GROUP BY customer_id, product_name
)
SELECT a.product_name AS product_a, b.product_name AS product_b,
       count(*) AS both_customers, a.buyers AS customers_a, b.buyers AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b USING (customer_id)
WHERE a.product_name < b.product_name
GROUP BY product_a, product_b, customers_a, customers_b
HAVING count(*) >= 3
