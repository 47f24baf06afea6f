-- Each data line with its fields `f`, null texts made null, and the place of its first misfit.
WITH layout (place, name, kind, longest) AS (
    VALUES (1, 'transaction_id', 'text', 30), (2, 'txn_date', 'date', 0), (3, 'month', 'int', 0),
           (4, 'year', 'int', 0), (5, 'yearmonth', 'text', 8), (6, 'region', 'text', 20),
           (7, 'salesperson_id', 'text', 10), (8, 'salesperson_name', 'text', 100),
           (9, 'product_category', 'text', 50), (10, 'product_name', 'text', 100),
           (11, 'customer_segment', 'text', 10), (12, 'customer_id', 'text', 15),
           (13, 'units_sold', 'int', 0), (14, 'unit_price', 'double', 0),
           (15, 'discount_pct', 'double', 0), (16, 'gross_revenue', 'money', 0),
           (17, 'discount_amount', 'money', 0), (18, 'net_revenue', 'money', 0),
           (19, 'cost_per_unit', 'money', 0), (20, 'total_cost', 'money', 0),
           (21, 'gross_profit', 'money', 0), (22, 'profit_margin_pct', 'money', 0),
           (23, 'monthly_target', 'money', 0), (24, 'return_flag', 'flag', 0),
           (25, 'payment_method', 'text', 20), (26, 'source_file', 'text', 200),
           (27, 'loaded_at', 'time', 0)
), lines AS (
    SELECT file_name, line_no, line,
           [if(text IN ('', 'NULL', 'null'), NULL, text) FOR text IN [
               if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ]] AS f,
           NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){27}') AS is_malformed
    FROM stage_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line, ' ') != ''
), misfits AS (
    SELECT file_name, line_no, min({place: place, name: name, kind: kind, text: text}) AS misfit
    FROM (SELECT *, unnest(f) AS text, generate_subscripts(f, 1) AS place FROM lines)
    JOIN layout USING (place)
    WHERE text IS NOT NULL AND NOT is_malformed AND CASE kind
        WHEN 'text' THEN length(text) <= longest
        WHEN 'flag' THEN regexp_full_match(lower(text), 'true|t|yes|y|on|1|false|f|no|n|off|0')
        WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
            AND year(try_cast(text AS DATE)) > 0
        WHEN 'time' THEN
            regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?')
            AND year(try_cast(text AS TIMESTAMP)) > 0
        ELSE regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND CASE kind
            WHEN 'double' THEN isfinite(try_cast(text AS DOUBLE))
            WHEN 'money' THEN try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
            WHEN 'int' THEN try_cast(try_cast(text AS DECIMAL(18, 0)) AS INT) IS NOT NULL
        END
    END IS NOT TRUE
    GROUP BY file_name, line_no
)
SELECT *, is_malformed OR misfit IS NOT NULL AS is_error
FROM lines LEFT JOIN misfits USING (file_name, line_no)
