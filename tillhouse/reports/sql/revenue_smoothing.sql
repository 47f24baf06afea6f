-- The recurrence written out: each earlier month weighs half as much as the one after it.
WITH sold AS (
    SELECT salesperson_id, month_start, sum(net_revenue)::DOUBLE AS amount
    FROM (${priced_sales})
    WHERE salesperson_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT salesperson_id, min(month_start) AS first_month,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS day
    FROM sold
    GROUP BY salesperson_id
)
SELECT salesperson_id, day AS month_start,
       coalesce(sum(amount) FILTER (sold.month_start = day), 0) AS revenue,
       coalesce(sum(
           amount * if(sold.month_start = first_month, 1, 0.5)
           * pow(0.5, date_diff('month', sold.month_start, day))
       ), 0) AS smoothed_revenue
FROM calendar JOIN sold USING (salesperson_id)
WHERE sold.month_start <= day
GROUP BY salesperson_id, day
