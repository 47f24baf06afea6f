"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import run_sql
from tillhouse.reports import queries
from tillhouse.statements import load_statement

SALES_SUBQUERY = f"({load_statement('priced_sales')})"

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sf0.1", "awkward", "empty"], indirect=True
)


def test_unique_customers(spark, data_dir):
    periods_expr = (
        "unnest([strftime(txn_date, '%Y-%m'), strftime(txn_date, '%Y'), 'all'])"
    )
    _, exact = run_sql(
        f"SELECT region, period, count(*), count(DISTINCT customer_id)"
        f" FROM (SELECT *, {periods_expr} AS period FROM {SALES_SUBQUERY} WHERE customer_id IS NOT NULL)"
        f" GROUP BY ALL",
        data_dir,
    )
    approx = {
        row[:2]: row
        for row in queries.approx_unique_customers(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for region, period, row_count, customer_count in exact:
        assert approx[region, period].sale_rows == row_count
        assert approx[region, period].approx_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_sale_quantiles(spark, data_dir):
    _, exact = run_sql(
        f"SELECT (year(txn_date), product_category, customer_segment),"
        f" list_sort(list(net_revenue::DOUBLE))"
        f" FROM {SALES_SUBQUERY} WHERE NOT return_flag AND net_revenue IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    approx = {
        row[:3]: row for row in queries.approx_sale_quantiles(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for key, values in exact:
        count, *estimates = approx[key][3:]
        assert count == len(values)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_frequent_customers(spark, data_dir):
    _, exact = run_sql(
        f"SELECT year(txn_date) AS y, customer_id, count(*), sum(count(*)) OVER (PARTITION BY y)"
        f" FROM {SALES_SUBQUERY} WHERE customer_id IS NOT NULL GROUP BY y, customer_id",
        data_dir,
    )
    approx = {
        row[:2]: row
        for row in queries.approx_frequent_customers(spark, data_dir).collect()
    }
    assert approx.keys() <= {row[:2] for row in exact}
    for year, customer_id, row_count, year_rows in exact:
        if estimate := approx.get((year, customer_id)):
            assert estimate.year_rows == year_rows and row_count >= 0.001 * year_rows
            assert abs(estimate.approx_rows - row_count) <= 0.001 * year_rows
        else:
            assert row_count < 0.002 * year_rows
