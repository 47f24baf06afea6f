"""Metrics for the executive dashboard. Rounding is left to the presentation layer."""

from itertools import combinations

from pyspark.sql import DataFrame

from tillhouse.functions.measures import mean, percent, ratio, total
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.distinct import DistinctCount, summarise
from tillhouse.operators.slices import summarise_grouping_sets
from tillhouse.reports.base import priced_sales

FILTER_COLUMNS = ("year", "region", "product_category", "customer_segment")

_ORDERS_AND_CUSTOMERS = {"orders": "transaction_id", "unique_customers": "customer_id"}
_REVENUE_AND_PROFIT = {"revenue": "net_revenue", "profit": "gross_profit"}


def _percent_of_total(measure: str) -> str:
    """Return SQL for a group's measure as a percentage of the grand total."""
    return percent(measure, f"sum({measure}) OVER ()")


def executive_kpis(fact: DataFrame) -> DataFrame:
    """Return the headline revenue, profit and customer KPIs as exactly one row."""
    sales = priced_sales(fact)
    # Compute the distinct counts separately so the IDs are shuffled without the partial sums.
    distinct_counts = sales.selectExpr(
        "array(count(DISTINCT transaction_id), count(DISTINCT customer_id))"
    )
    totals = sales.agg(
        *aliased_columns(
            total_revenue=total("net_revenue"),
            total_gross_revenue=total("gross_revenue"),
            total_discount=total("discount_amount"),
            total_profit=total("gross_profit"),
            avg_margin=mean("profit_margin_pct"),
        )
    )
    return totals.withColumn("ids", distinct_counts.scalar()).select(
        "total_revenue",
        "total_gross_revenue",
        "total_discount",
        "total_profit",
        *aliased_columns(
            total_orders="ids[0]",
            unique_customers="ids[1]",
            avg_order_value=ratio("total_revenue", "ids[0]"),
            revenue_per_customer=ratio("total_revenue", "ids[1]"),
        ),
        "avg_margin",
        *aliased_columns(profit_pct=percent("total_profit", "total_revenue")),
    )


def revenue_trend(fact: DataFrame) -> DataFrame:
    """Aggregate revenue, profit and orders by transaction year, quarter, month and day."""
    period_starts = {
        grain: f"trunc(txn_date, '{grain}')" for grain in ("year", "quarter", "month")
    }
    period_starts["day"] = "txn_date"
    sales = priced_sales(fact).select(
        "transaction_id",
        *_REVENUE_AND_PROFIT.values(),
        *aliased_columns(**period_starts),
    )
    grouping_sets = {grain: [grain] for grain in period_starts}
    trend = summarise_grouping_sets(
        sales, grouping_sets, _REVENUE_AND_PROFIT, {"orders": "transaction_id"}
    )
    return _cast_amounts_to_double(trend).select(
        *aliased_columns(
            grain="sliced_by", period_start=f"coalesce({', '.join(period_starts)})"
        ),
        *_REVENUE_AND_PROFIT,
        "orders",
    )


def region_performance(fact: DataFrame) -> DataFrame:
    """Return revenue, profit, margin, orders, customers, headcount and revenue share by region."""
    aggregations = {
        "revenue": "sum(net_revenue)",
        "profit": "sum(gross_profit)",
        "avg_margin": mean("profit_margin_pct"),
        "orders": DistinctCount("transaction_id"),
        "unique_customers": DistinctCount("customer_id"),
        "headcount": DistinctCount("salesperson_id"),
    }
    regions = summarise(priced_sales(fact), ["region"], aggregations)
    return _cast_amounts_to_double(
        regions.select(
            "*", *aliased_columns(revenue_share_pct=_percent_of_total("revenue"))
        )
    )


def category_analysis(fact: DataFrame) -> DataFrame:
    """Return revenue, profit, discounts, units, margin and share of totals by category."""
    categories = priced_sales(fact).groupBy("product_category")
    return categories.agg(
        *aliased_columns(
            revenue=total("net_revenue"),
            profit=total("gross_profit"),
            total_discount=total("discount_amount"),
            units="sum(units_sold)",
            avg_margin=mean("profit_margin_pct"),
            revenue_share_pct=_percent_of_total("sum(net_revenue)"),
            profit_share_pct=_percent_of_total("sum(gross_profit)"),
        )
    )


def segment_share(fact: DataFrame) -> DataFrame:
    """Break down sales, customers and revenue by customer segment."""
    segments = priced_sales(fact).groupBy("customer_segment")
    return segments.agg(
        *aliased_columns(
            sale_rows="count(*)",
            unique_customers="count(DISTINCT customer_id)",
            revenue=total("net_revenue"),
            row_share_pct=_percent_of_total("count(*)"),
            revenue_share_pct=_percent_of_total("sum(net_revenue)"),
        )
    )


def filter_slices(fact: DataFrame) -> DataFrame:
    """Aggregate the executive metrics for every combination of `FILTER_COLUMNS`.

    `sliced_by` lists the active filters, which distinguishes an unset filter from a null value.
    """
    grouping_sets = {
        ",".join(columns) or "all": columns
        for size in range(len(FILTER_COLUMNS) + 1)
        for columns in combinations(FILTER_COLUMNS, size)
    }
    sales = priced_sales(fact)
    slices = summarise_grouping_sets(
        sales, grouping_sets, _REVENUE_AND_PROFIT, _ORDERS_AND_CUSTOMERS
    )
    return _cast_amounts_to_double(slices)


def _cast_amounts_to_double(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: df[name].cast("double") for name in _REVENUE_AND_PROFIT}
    )
