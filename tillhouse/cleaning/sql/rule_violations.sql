WITH refused AS (FROM (${screened_rows}) WHERE reject_reason = 'business_rule'),
faults AS (
    SELECT row_id, source_file, 'unit_price' AS column_name, unit_price AS text
    FROM refused WHERE price <= 0
    UNION ALL
    SELECT row_id, source_file, 'discount_pct', discount_pct
    FROM refused WHERE discount IS NULL OR discount NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT row_id, source_file, 'units_sold', units_sold
    FROM refused WHERE units IS NULL OR abs(units) > 2147483647
)
SELECT source_file, column_name, count(*) AS violations, count(*) - count(text) AS missing_values,
       any_value(text ORDER BY row_id) AS example
FROM faults
GROUP BY source_file, column_name
