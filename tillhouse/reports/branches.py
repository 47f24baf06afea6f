"""Branch and salesperson reports. A sale's branch is parsed from its source file name."""

from pyspark.sql import DataFrame

from tillhouse.functions import periods
from tillhouse.functions.file_names import file_branch, file_month_number
from tillhouse.functions.measures import growth_percent, total
from tillhouse.functions.sales import HAS_POSITIVE_PRICE
from tillhouse.functions.sql import aliased_columns, hash_prefixed_key
from tillhouse.operators.projection import with_pushdown_barrier
from tillhouse.reports.base import priced_sales


def like_for_like_growth(fact: DataFrame) -> DataFrame:
    """Return monthly year-over-year growth, overall and for branches active in both periods.

    A branch is active in a month if its file for that month is loaded; late-arriving sales in its
    other files are not enough. The difference between the two rates reflects branch openings,
    closures and missing files. Files with no branch in their name are excluded.
    """
    sale_month = f"if({HAS_POSITIVE_PRICE}, {periods.month_number('txn_date')}, NULL)"
    file_revenue = fact.groupBy(
        "source_file", *aliased_columns(sold_in=sale_month)
    ).agg(*aliased_columns(sold="coalesce(sum(net_revenue), 0)"))
    stack_expr = f"""
        stack(2, sold_in, sold, false, {file_month_number("source_file")}, NULL, true)
        AS (of_month, amount, is_file)"""
    branch_months = (
        with_pushdown_barrier(file_revenue, branch=file_branch("source_file"))
        .selectExpr("branch", stack_expr)
        .filter("branch IS NOT NULL AND of_month IS NOT NULL")
        # Emit each month twice: as the current period and as the baseline for 12 months later.
        .selectExpr(
            "*", "stack(2, of_month, false, of_month + 12, true) AS (month, is_base)"
        )
        .groupBy("branch", "month")
        .agg(
            *aliased_columns(
                now="sum(coalesce(amount, 0)) FILTER (WHERE NOT is_base)",
                base="sum(coalesce(amount, 0)) FILTER (WHERE is_base)",
                has_file="bool_or(is_file AND NOT is_base)",
                had_file="bool_or(is_file AND is_base)",
            )
        )
    )
    comparable_filter = "FILTER (WHERE has_file AND had_file)"
    monthly_growth = branch_months.groupBy(
        *aliased_columns(month_start=periods.first_day("month"))
    ).agg(
        *aliased_columns(
            branches="count_if(has_file)",
            comparable_branches=f"count(*) {comparable_filter}",
            revenue=total("now"),
            prev_year_revenue=total("base"),
            growth_pct=growth_percent("sum(now)", "sum(base)"),
            like_for_like_pct=growth_percent(
                f"sum(now) {comparable_filter}", f"sum(base) {comparable_filter}"
            ),
        )
    )
    return monthly_growth.filter(
        "revenue IS NOT NULL AND prev_year_revenue IS NOT NULL"
    )


def salesperson_history(fact: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) of each salesperson's region.

    Each month is assigned the region with the most sales, so an outlier row does not start a new
    period. `valid_to` is null for the current period. Sales are aggregated to one row per
    salesperson and month before any window function runs.
    """
    history_window = "OVER (PARTITION BY salesperson_id ORDER BY valid_from)"
    return (
        priced_sales(fact, "salesperson_id IS NOT NULL", "trim(region) != ''")
        .groupBy(
            "salesperson_id",
            *aliased_columns(valid_from="trunc(txn_date, 'MM')", place="trim(region)"),
        )
        .count()
        .groupBy(*hash_prefixed_key("salesperson_id"), "valid_from")
        .agg(*aliased_columns(region="min(struct(-count, place)).place"))
        .select(
            "*",
            *aliased_columns(
                has_moved=f"region IS DISTINCT FROM lag(region) {history_window}"
            ),
        )
        .filter("has_moved")
        .selectExpr(
            "salesperson_id",
            "region",
            "valid_from",
            f"lead(valid_from) {history_window} - 1 AS valid_to",
        )
    )
