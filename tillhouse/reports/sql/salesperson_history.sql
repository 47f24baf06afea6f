WITH months AS (
    SELECT salesperson_id, trim(region, ' ') AS place, month_start
    FROM (${priced_sales})
    WHERE salesperson_id IS NOT NULL AND place != ''
    GROUP BY salesperson_id, place, month_start
    QUALIFY 1 = row_number() OVER (
        PARTITION BY salesperson_id, month_start ORDER BY count(*) DESC, place
    )
), moves AS (
    FROM months
    QUALIFY place IS DISTINCT FROM
            lag(place) OVER (PARTITION BY salesperson_id ORDER BY month_start)
)
SELECT salesperson_id, place AS region, month_start AS valid_from,
       (SELECT min(month_start) - 1 FROM moves AS later
        WHERE later.salesperson_id = moves.salesperson_id
          AND later.month_start > moves.month_start) AS valid_to
FROM moves
