"""Revenue reports by region, segment, discount level, payment method and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    percent,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    total,
)
from tillhouse.functions.sales import BOOKED_MONTH, IS_NOT_RETURNED
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.distinct import DistinctCount, summarise
from tillhouse.reports.base import nulls_last, priced_sales


def regional_rank(fact: DataFrame) -> DataFrame:
    """Rank regions by revenue within each booked year, with profit and revenue per salesperson."""
    headcount = "count(DISTINCT salesperson_id)"
    rank = "rank() OVER (PARTITION BY year ORDER BY sum(net_revenue) DESC NULLS LAST)"
    return (
        priced_sales(fact)
        .groupBy("region", "year")
        .agg(
            *aliased_columns(
                annual_revenue=total("net_revenue"),
                annual_profit=total("gross_profit"),
                avg_margin=rounded_mean("profit_margin_pct"),
                headcount=headcount,
                revenue_per_head=rounded_ratio("sum(net_revenue)", headcount),
                revenue_rank=f"bigint({rank})",
            )
        )
        .orderBy(*nulls_last("year", "revenue_rank", "region"))
    )


def rolling_revenue(fact: DataFrame, months: int = 3) -> DataFrame:
    """Return monthly revenue by region and its average over the last `months` months with sales."""
    rolling_window = (
        Window.partitionBy("region")
        .orderBy(*nulls_last(*BOOKED_MONTH))
        .rowsBetween(1 - months, Window.currentRow)
    )
    return (
        priced_sales(fact)
        .groupBy("region", *BOOKED_MONTH)
        .agg(F.sum("net_revenue").alias("revenue"))
        .withColumns(
            {
                "sum": F.sum("revenue").over(rolling_window),
                "n": F.count("revenue").over(rolling_window),
            }
        )
        .selectExpr(
            "region",
            *BOOKED_MONTH,
            "double(revenue) AS monthly_revenue",
            f"{rounded_ratio('sum', 'n')} AS rolling_{months}m_avg",
        )
        .orderBy(*nulls_last("region", *BOOKED_MONTH))
    )


def segment_trend(fact: DataFrame) -> DataFrame:
    """Return monthly revenue, margin, customers and average transaction value by segment."""
    group_keys = ["yearmonth", "year", "month", "customer_segment"]
    aggregations = {
        "amount": "sum(net_revenue)",
        "avg_margin": rounded_mean("profit_margin_pct"),
        "unique_customers": DistinctCount("customer_id"),
        "transactions": DistinctCount("transaction_id"),
    }
    monthly_metrics = summarise(priced_sales(fact), group_keys, aggregations)
    return monthly_metrics.select(
        *group_keys,
        *aliased_columns(revenue="double(amount)"),
        "avg_margin",
        "unique_customers",
        *aliased_columns(avg_transaction_value=rounded_ratio("amount", "transactions")),
    ).orderBy(*nulls_last("year", "month", "customer_segment", "yearmonth"))


def discount_impact(fact: DataFrame) -> DataFrame:
    """Compute revenue and discount cost for each discount level, excluding returns."""
    return (
        priced_sales(fact, IS_NOT_RETURNED)
        .groupBy("discount_pct")
        .agg(
            *aliased_columns(
                transaction_count="count(*)",
                total_revenue=total("net_revenue"),
                revenue_sacrificed=total("discount_amount"),
                avg_margin=rounded_mean("profit_margin_pct"),
                effective_discount_rate=rounded_percent(
                    "sum(discount_amount)", "sum(gross_revenue)"
                ),
            )
        )
        .orderBy(*nulls_last("discount_pct"))
    )


def return_rate(fact: DataFrame) -> DataFrame:
    """Compute the return rate and revenue lost to returns by category and region."""
    return (
        priced_sales(fact)
        .groupBy("product_category", "region")
        .agg(
            *aliased_columns(
                total_transactions="count(*)",
                returns="count_if(return_flag)",
                return_rate_pct=rounded_percent("count_if(return_flag)", "count(*)"),
                revenue_lost_to_returns=total("if(return_flag, abs(net_revenue), 0)"),
            )
        )
        .orderBy(F.desc("return_rate_pct"), *nulls_last("product_category", "region"))
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Compute each payment method's monthly share of segment revenue and its return rate."""
    segment_revenue = (
        "sum(sum(net_revenue)) OVER (PARTITION BY month_start, customer_segment)"
    )
    return (
        priced_sales(fact)
        .withColumn("month_start", F.trunc("txn_date", "month"))
        .groupBy("month_start", "customer_segment", "payment_method")
        .agg(
            *aliased_columns(
                sale_rows="count(*)",
                revenue=total("net_revenue"),
                revenue_share_pct=percent("sum(net_revenue)", segment_revenue),
                return_rate_pct=percent("count_if(return_flag)", "count(*)"),
            )
        )
    )
