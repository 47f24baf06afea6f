"""Approximate metrics from mergeable sketches, which shuffle a few KB per group at any scale."""

from pyspark.sql import DataFrame

from tillhouse.functions.sales import IS_NOT_RETURNED
from tillhouse.functions.sql import aliased_columns
from tillhouse.reports.base import priced_sales

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# The rank error of a quantile is at most 1/5,000 of the group size.
_QUANTILE_ACCURACY = 5_000


def build_customer_sketches(fact: DataFrame) -> DataFrame:
    """Return the sales count and a HyperLogLog sketch of customer IDs per region and month."""
    return (
        priced_sales(fact, "customer_id IS NOT NULL")
        .groupBy("region", *aliased_columns(month_start="trunc(txn_date, 'month')"))
        .agg(
            *aliased_columns(
                sale_rows="count(*)",
                customers=f"hll_sketch_agg(xxhash64(customer_id), {_REGISTER_BITS})",
            )
        )
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region by month, year and all time.

    Only needs the output of `build_customer_sketches`.
    """
    period_labels = (
        "array(left(string(month_start), 7), left(string(month_start), 4), 'all')"
    )
    return (
        sketches.selectExpr("*", f"explode({period_labels}) AS period")
        .groupBy("region", "period")
        .agg(
            *aliased_columns(
                sale_rows="sum(sale_rows)",
                approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
    )


def estimate_sale_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 sale value per year, category and segment, excluding returns."""
    probabilities = "array(0.5, 0.9, 0.99)"
    quantiles = (
        f"percentile_approx(double(net_revenue), {probabilities}, {_QUANTILE_ACCURACY})"
    )
    return (
        priced_sales(fact, IS_NOT_RETURNED, "net_revenue IS NOT NULL")
        .groupBy(
            *aliased_columns(year="year(txn_date)"),
            "product_category",
            "customer_segment",
        )
        .agg(*aliased_columns(sale_rows="count(*)", quantiles=quantiles))
        .select(
            "*",
            *aliased_columns(
                p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
            ),
        )
        .drop("quantiles")
    )


def estimate_frequent_customers(fact: DataFrame, share: float = 0.002) -> DataFrame:
    """Find each year's heavy hitters: all customers with at least `share` of the sales rows.

    Customers below half of `share` are never returned. A frequent-items sketch with m counters
    has an error of at most 3.5/m of the row count. It is sized to keep that error below a
    quarter of `share`, and the threshold is midway between the two bounds.
    """
    num_candidates = round(2 / share)
    num_counters = round(16 / share)
    top_k = f"approx_top_k(customer_id, {num_candidates}, {num_counters})"
    return (
        priced_sales(fact, "customer_id IS NOT NULL")
        .groupBy(*aliased_columns(year="year(txn_date)"))
        .agg(*aliased_columns(year_rows="count(*)", top=top_k))
        .selectExpr("year", "inline(top) AS (customer_id, approx_rows)", "year_rows")
        .filter(f"approx_rows >= {0.75 * share!r}D * year_rows")
    )
