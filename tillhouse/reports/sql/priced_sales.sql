-- Priced sales as reports see them. Amounts also come in cents: a quotient of whole numbers
-- lands exactly on a half when it should, and so rounds the right way.
SELECT * REPLACE (
           array_to_string(
               [upper(word[1]) || lower(word[2:]) FOR word IN string_split(region, ' ')], ' '
           ) AS region,
           abs(units_sold::BIGINT) AS units_sold
       ),
       (net_revenue::DECIMAL(30, 2) * 100)::HUGEINT AS revenue_cents,
       (profit_margin_pct::DECIMAL(30, 2) * 100)::HUGEINT AS margin_cents,
       (monthly_target::DECIMAL(30, 2) * 100)::HUGEINT AS target_cents,
       date_trunc('month', txn_date)::DATE AS month_start,
       coalesce(NOT ends_with(product_name, ' - Unknown Product'), false) AS is_named
FROM fact_txns
WHERE unit_price > 0
