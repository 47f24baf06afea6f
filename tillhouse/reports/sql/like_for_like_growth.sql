WITH delivered AS (
    SELECT DISTINCT source_file, split_part(source_file, '_', 3) AS branch,
           try_strptime(source_file[:7], '%Y_%m')::DATE AS month_start
    FROM fact_txns
    WHERE regexp_full_match(source_file, '\d{4}_(0[1-9]|1[0-2])_[A-Za-z0-9]+_sales\.csv')
), entries AS (
    SELECT branch, sales.month_start, coalesce(revenue_cents, 0) AS cents, false AS is_file
    FROM (${priced_sales}) sales JOIN delivered USING (source_file)
    UNION ALL SELECT branch, month_start, 0, true FROM delivered
), trade AS (
    SELECT branch, month_start, sum(cents) AS cents, bool_or(is_file) AS has_file
    FROM entries GROUP BY ALL
), a_year_before AS (
    SELECT branch, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, cents AS base,
           has_file AS had_file
    FROM trade
)
SELECT month_start, count(*) FILTER (has_file) AS branches,
       count(*) FILTER (has_file AND had_file) AS comparable_branches,
       sum(cents) / 100 AS revenue, sum(base) / 100 AS prev_year_revenue,
       round(1000 * (sum(cents) - sum(base)) / nullif(sum(base), 0)) / 10 AS growth_pct,
       round(1000 * sum(cents - base) FILTER (has_file AND had_file)
             / nullif(sum(base) FILTER (has_file AND had_file), 0)) / 10 AS like_for_like_pct
FROM trade FULL JOIN a_year_before USING (branch, month_start)
GROUP BY month_start
HAVING count(cents) > 0 AND count(base) > 0
