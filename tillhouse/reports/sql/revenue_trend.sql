SELECT grain, date_trunc(grain, txn_date)::DATE AS period_start,
       sum(net_revenue)::DOUBLE AS revenue,
       sum(gross_profit)::DOUBLE AS profit,
       count(DISTINCT transaction_id) AS orders
FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS grain FROM (${priced_sales}))
GROUP BY ALL
