WITH kept AS (FROM (${screened_rows}) WHERE reject_reason IS NULL)
SELECT row_id, 'region' AS column_name, source_file, region AS raw_value, title_region AS new_value
FROM kept WHERE region != title_region
UNION ALL
SELECT row_id, 'unit_price', source_file, unit_price, unit_price[4:]
FROM kept WHERE starts_with(unit_price, 'Rs.')
UNION ALL
SELECT row_id, 'product_name', source_file, NULL, product_category || ' - Unknown Product'
FROM kept WHERE product_name IS NULL AND product_category IS NOT NULL
UNION ALL
SELECT row_id, 'units_sold', source_file, units_sold, (-units)::BIGINT::VARCHAR
FROM kept WHERE units < 0
