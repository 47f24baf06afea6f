WITH raw AS (
    FROM drop_rows UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        month, year, gross_revenue, discount_amount, net_revenue, cost_per_unit, total_cost,
        gross_profit, profit_margin_pct, monthly_target, return_flag
    ))
), clean AS (
    UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM (${clean_rows}))
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE ends_null
)
SELECT source_file, column_name,
       count(text) AS lost_values,
       count(*) - count(text) AS null_before,
       any_value(text ORDER BY row_id) AS example
FROM raw JOIN clean USING (row_id, column_name)
WHERE ends_null
GROUP BY source_file, column_name
HAVING lost_values > 0
