SELECT row_id, transaction_id, txn_date,
       try_cast(trunc(try_cast(n_month AS DOUBLE)) AS INT) AS month,
       try_cast(trunc(try_cast(n_year AS DOUBLE)) AS INT) AS year,
       strftime(txn_date, '%Y-%m') AS yearmonth,
       title_region AS region,
       salesperson_id, salesperson_name, product_category,
       coalesce(product_name, product_category || ' - Unknown Product') AS product_name,
       customer_segment, customer_id,
       try_cast(abs(units) AS INT) AS units_sold,
       price AS unit_price,
       discount AS discount_pct,
       try_cast(COLUMNS('^n_(gross_.*|discount_amount|net_.*|.*cost.*|profit_.*|monthly_.*)$')
                AS DECIMAL(18, 2)) AS "\1",
       CASE WHEN lower(trim(return_flag, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(return_flag, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
       END AS return_flag,
       payment_method, source_file
FROM (${screened_rows})
WHERE reject_reason IS NULL
