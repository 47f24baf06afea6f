WITH to_date AS (
    SELECT DISTINCT salesperson_id, month_start,
           coalesce(sum(net_revenue) OVER (PARTITION BY salesperson_id, month_start), 0) AS own,
           coalesce(sum(net_revenue) OVER so_far, 0) AS gathered,
           avg(monthly_target) OVER so_far * month(month_start) AS ytd_target
    FROM (${priced_sales})
    WHERE salesperson_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY salesperson_id, year(month_start) ORDER BY month_start)
)
SELECT salesperson_id, month_start,
       own::DOUBLE AS revenue,
       gathered::DOUBLE AS ytd_revenue,
       ytd_target,
       100 * gathered / nullif(ytd_target, 0) AS ytd_ach_pct,
       rank() OVER (PARTITION BY month_start ORDER BY gathered DESC) AS ytd_rank
FROM to_date
