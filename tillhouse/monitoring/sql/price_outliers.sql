SELECT source_file, transaction_id, txn_date, product_name, unit_price,
       median(unit_price) OVER (PARTITION BY product_name, year(txn_date)) AS median_price,
       unit_price / median_price AS price_ratio
FROM (${priced_sales})
WHERE is_named
QUALIFY unit_price > 4 * median_price OR unit_price < median_price / 4
