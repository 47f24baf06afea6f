SELECT sale_month, months_late, count(*) AS sale_rows,
       count(DISTINCT source_file) AS files,
       sum(net_revenue)::DOUBLE AS revenue,
       100 * sum(count(*)) OVER (own ORDER BY months_late) / sum(count(*)) OVER own AS complete_pct
FROM (
    SELECT *, month_start AS sale_month,
           date_diff('month', month_start, try_strptime(source_file[:7], '%Y_%m'))::INT
               AS months_late
    FROM (${priced_sales})
    WHERE regexp_matches(source_file, '^\d{4}_(0[1-9]|1[0-2])_')
)
GROUP BY sale_month, months_late
WINDOW own AS (PARTITION BY sale_month)
