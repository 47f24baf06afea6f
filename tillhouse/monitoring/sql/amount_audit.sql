WITH sales AS (
    SELECT *, units_sold::DECIMAL(19, 0) AS units,
           gross_revenue::DECIMAL(20, 2) AS gross,
           gross - discount_amount AS net,
           net - total_cost AS profit
    FROM (${priced_sales})
), checks (source_file, transaction_id, column_name, stored, expected) AS (
    SELECT source_file, transaction_id, 'gross_revenue', gross_revenue,
           units * unit_price::VARCHAR::DECIMAL(19, 2)
    FROM sales
    UNION ALL
    SELECT source_file, transaction_id, 'discount_amount', discount_amount,
           round(gross * discount_pct::VARCHAR::DECIMAL(12, 2) * 0.01, 2)
    FROM sales
    UNION ALL
    SELECT source_file, transaction_id, 'total_cost', total_cost, units * cost_per_unit
    FROM sales
    UNION ALL
    SELECT source_file, transaction_id, 'net_revenue', net_revenue, if(return_flag, -abs(net), net)
    FROM sales WHERE return_flag IS NOT NULL
    UNION ALL
    SELECT source_file, transaction_id, 'gross_profit', gross_profit,
           if(return_flag, -abs(profit), profit)
    FROM sales WHERE return_flag IS NOT NULL
)
SELECT source_file, transaction_id, column_name,
       stored::DOUBLE AS stored_value, expected::DOUBLE AS expected_value
FROM checks
WHERE abs(stored - expected) > 0.01
