"""Customer reports: ABC classification, cohort retention and RFM scoring.

The data is heavily skewed towards the walk-in account, so each report aggregates by customer first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions import periods
from tillhouse.functions.measures import percent, total
from tillhouse.functions.sales import IS_NOT_RETURNED
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.quantiles import compute_order_statistics
from tillhouse.reports.base import priced_sales

_HAS_CUSTOMER_ID = "customer_id IS NOT NULL"


def customer_activity(fact: DataFrame, **frequency_aggs: str) -> DataFrame:
    """Return recency (days before the latest sale), `frequency_aggs` and revenue per customer."""
    activity = scratch.materialize(
        priced_sales(fact, _HAS_CUSTOMER_ID)
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                last_day="max(txn_date)",
                **frequency_aggs,
                revenue="coalesce(sum(net_revenue), 0)",
            )
        )
    )
    recency = F.datediff(activity.agg(F.max("last_day")).scalar(), "last_day")
    return activity.select(
        "customer_id", recency.alias("recency_days"), *frequency_aggs, "revenue"
    )


def abc_classes(fact: DataFrame) -> DataFrame:
    """Rank customers with positive revenue into classes A (top 80% of revenue), B (next 15%), C."""
    customers = (
        priced_sales(fact, _HAS_CUSTOMER_ID)
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = with_running_totals(
        customers,
        order_by=[F.desc("revenue"), "customer_id"],
        totals={"revenue_position": "1", "cumulative": "revenue"},
    )
    value_class = """
        CASE WHEN cumulative - revenue < 0.80 * overall THEN 'A'
             WHEN cumulative - revenue < 0.95 * overall THEN 'B'
             ELSE 'C'
        END"""
    return ranked.withColumn("overall", ranked.agg(F.sum("revenue")).scalar()).select(
        "customer_id",
        *aliased_columns(revenue="double(revenue)"),
        "revenue_position",
        *aliased_columns(
            cumulative_share_pct=percent("cumulative", "overall"),
            value_class=value_class,
        ),
    )


def cohorts(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue by first-purchase cohort, excluding returns."""
    first_month = "min(month_number) OVER (PARTITION BY customer_id)"
    # Every customer is active in their first month, so the peak active count is the cohort size.
    cohort_size = "max(active_customers) OVER (PARTITION BY cohort)"
    return (
        priced_sales(fact, IS_NOT_RETURNED, _HAS_CUSTOMER_ID)
        .groupBy(
            "customer_id",
            *aliased_columns(month_number=periods.month_number("txn_date")),
        )
        .agg(F.sum("net_revenue").alias("revenue"))
        .withColumn("cohort", F.expr(first_month))
        .groupBy("cohort", "month_number")
        .agg(*aliased_columns(active_customers="count(*)", revenue=total("revenue")))
        .select(
            *aliased_columns(
                cohort_month=periods.first_day("cohort"),
                months_since="month_number - cohort",
            ),
            "active_customers",
            *aliased_columns(
                cohort_size=cohort_size,
                retention_pct=percent("active_customers", cohort_size),
            ),
            "revenue",
        )
    )


def rfm_scores(fact: DataFrame, levels: int = 5) -> DataFrame:
    """Score each customer from 1 to `levels` on recency, frequency and monetary value.

    A score increases by one for each full 1/`levels` of all customers who rank strictly lower.
    That equals the number of quantile cut points below the value, which avoids a global ranking.
    """
    customers = customer_activity(fact, orders="count(DISTINCT transaction_id)")
    metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "orders",
        "monetary_score": "revenue",
    }
    cut_positions = {
        f"cut_{k}": f"({k} * n + {levels - 1}) DIV {levels}" for k in range(1, levels)
    }
    metric_values = customers.select(
        F.posexplode(F.array(*aliased_columns(**metrics))).alias("kind", "merit")
    )
    cut_points = compute_order_statistics(
        metric_values, ["kind"], "merit", cut_positions
    ).agg(F.map_from_entries(F.collect_list(F.struct("kind", F.array(*cut_positions)))))
    scores = {
        name: f"1 + size(filter(cuts[{index}], cut -> cut < {metric}))"
        for index, (name, metric) in enumerate(metrics.items())
    }
    return customers.withColumn("cuts", cut_points.scalar()).select(
        "customer_id",
        "recency_days",
        "orders",
        *aliased_columns(revenue="double(revenue)", **scores),
    )
