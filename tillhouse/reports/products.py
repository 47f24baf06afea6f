"""Product reports: yearly category and product performance, and market basket analysis.

Window functions run over per-product aggregates, so they scale with catalogue size, not sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.measures import growth_percent, percent, rounded_mean, total
from tillhouse.functions.sales import IS_NOT_RETURNED, HAS_KNOWN_PRODUCT
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.cooccurrence import pack_baskets, count_pairs
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.reports.base import nulls_last, priced_sales


def category_yoy(fact: DataFrame) -> DataFrame:
    """Aggregate by category and booked year, with growth over the previous year that had sales."""
    year_window = Window.partitionBy("product_category").orderBy(*nulls_last("year"))
    return (
        priced_sales(fact)
        .groupBy("product_category", "year")
        .agg(
            *aliased_columns(
                current="sum(net_revenue)",
                revenue=total("net_revenue"),
                profit=total("gross_profit"),
                avg_margin=rounded_mean("profit_margin_pct"),
            )
        )
        .withColumn("previous", F.lag("current").over(year_window))
        .select(
            "*",
            *aliased_columns(
                prev_year_revenue="double(previous)",
                yoy_growth_pct=growth_percent("current", "previous"),
            ),
        )
        .drop("current", "previous")
        .orderBy(*nulls_last("product_category", "year"))
    )


def top_products(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` known products by revenue per category and year, including ties."""
    partition_clause = "PARTITION BY year, product_category"
    return (
        priced_sales(
            fact,
            HAS_KNOWN_PRODUCT,
            "net_revenue IS NOT NULL",
            "product_category IS NOT NULL",
        )
        .groupBy(
            *aliased_columns(year="year(txn_date)"), "product_category", "product_name"
        )
        .agg(*aliased_columns(net_revenue="sum(net_revenue)", units="sum(units_sold)"))
        .select(
            "year",
            "product_category",
            "product_name",
            *aliased_columns(
                revenue="double(net_revenue)",
                units="units",
                revenue_rank=f"bigint(rank() OVER ({partition_clause} ORDER BY net_revenue DESC))",
                category_share_pct=percent(
                    "net_revenue", f"sum(net_revenue) OVER ({partition_clause})"
                ),
            ),
        )
        .filter(f"revenue_rank <= {top_n:d}")
    )


def price_volume_bridge(fact: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into three effects.

    Volume is the change in units at the prior price, price is the change in price times current
    units, and range is the revenue of new products minus that of discontinued products.
    """
    yearly_totals = (
        priced_sales(
            fact, IS_NOT_RETURNED, "net_revenue IS NOT NULL", "units_sold != 0"
        )
        .groupBy(
            "product_category",
            "product_name",
            *aliased_columns(sold_in="year(txn_date)"),
        )
        .agg(*aliased_columns(amount="sum(net_revenue)", units="sum(units_sold)"))
    )
    # Emit each product-year twice: as the current year (suffix 1) and as next year's baseline (0).
    year_pairs = (
        yearly_totals.selectExpr(
            "*", "stack(2, sold_in, true, sold_in + 1, false) AS (year, is_own)"
        )
        .groupBy("product_category", "product_name", "year")
        .agg(
            *aliased_columns(
                r1="max(amount) FILTER (WHERE is_own)",
                q1="max(units) FILTER (WHERE is_own)",
                r0="max(amount) FILTER (WHERE NOT is_own)",
                q0="max(units) FILTER (WHERE NOT is_own)",
            )
        )
        .select("*", *aliased_columns(p1="double(r1) / q1", p0="double(r0) / q0"))
    )
    return (
        year_pairs.groupBy("product_category", "year")
        .agg(
            *aliased_columns(
                revenue=total("r1"),
                prev_revenue=total("r0"),
                volume_effect="coalesce(sum((q1 - q0) * p0), 0)",
                price_effect="coalesce(sum((p1 - p0) * q1), 0)",
                range_effect=total("if(r0 IS NULL, r1, if(r1 IS NULL, -r0, 0))"),
            )
        )
        .filter("revenue IS NOT NULL AND prev_revenue IS NOT NULL")
    )


def product_affinity(fact: DataFrame, min_customers: int = 3) -> DataFrame:
    """Compute the lift of product pairs bought by the same customers, excluding returns.

    A lift above 1 means that more customers bought both than expected by chance.
    """
    sales = priced_sales(
        fact, IS_NOT_RETURNED, HAS_KNOWN_PRODUCT, "customer_id IS NOT NULL"
    )
    products = sales.select("product_name").distinct()
    catalogue = with_row_number(products, ["product_name"], "position").selectExpr(
        "product_name", "position - 1 AS item"
    )
    purchases = sales.selectExpr("customer_id AS basket", "product_name")
    baskets = scratch.materialize(
        pack_baskets(join_lookup(purchases, catalogue, ["product_name"]))
    )
    pair_counts = scratch.materialize(count_pairs(baskets, catalogue.count()))

    item_counts = catalogue.join(
        pair_counts.filter("item_a = item_b").selectExpr("item_a AS item", "baskets"),
        "item",
    )
    customer_count = baskets.agg(F.count_distinct("basket")).scalar()
    return (
        pair_counts.filter(f"item_a < item_b AND baskets >= {min_customers:d}")
        .join(item_counts.toDF("item_a", "product_a", "customers_a"), "item_a")
        .join(item_counts.toDF("item_b", "product_b", "customers_b"), "item_b")
        .selectExpr(
            "product_a",
            "product_b",
            "baskets AS both_customers",
            "customers_a",
            "customers_b",
        )
        .withColumn(
            "lift",
            F.expr("both_customers / customers_a / customers_b") * customer_count,
        )
    )
