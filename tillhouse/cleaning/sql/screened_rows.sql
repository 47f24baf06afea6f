-- Every raw row with its verdict. A column n_<name> is the text of <name> if that is a number.
WITH numbers AS (
    SELECT *,
           nullif(regexp_extract(
               COLUMNS('^(month|year|unit|discount_|gross_|net_|.*cost|profit_).*$'),
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
           ), '') AS "n_\0",
           row_id NOT IN (SELECT row_id FROM (${dedup_rows})) AS is_copy,
           regexp_replace(unit_price, '^Rs\.', '') AS bare_price
    FROM drop_rows
), parsed AS (
    SELECT *,
           if(regexp_full_match(date, '\d\d-\d\d-\d{4}') AND date[7:] != '0000',
              try_strptime(date, '%d-%m-%Y')::DATE, NULL) AS txn_date,
           if(regexp_full_match(bare_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(bare_price AS DOUBLE), NULL) AS price,
           try_cast(n_discount_pct AS DOUBLE) AS discount,
           trunc(try_cast(n_units_sold AS DOUBLE)) AS units,
           array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN string_split(region, ' ')], ' '
           ) AS title_region
    FROM numbers
)
SELECT *,
       CASE WHEN is_copy THEN 'duplicate'
            WHEN txn_date IS NULL THEN 'bad_date'
            WHEN isfinite(price) IS NOT TRUE THEN 'corrupt_price'
            WHEN (price > 0 AND discount BETWEEN 0 AND 100 AND abs(units) <= 2147483647) IS NOT TRUE
                THEN 'business_rule'
       END AS reject_reason
FROM parsed
