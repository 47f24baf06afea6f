"""Entry points that run each report on the `fact_txns` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.reports import (
    branches,
    customers,
    dashboard,
    estimates,
    products,
    revenue,
)
from tillhouse.sources.tables import read_fact, save_table


def regional_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue within each year."""
    return revenue.regional_rank(read_fact(spark, data_dir))


def rolling_3m_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's monthly revenue with its rolling three-month average."""
    return revenue.rolling_revenue(read_fact(spark, data_dir), months=3)


def segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics for the business and consumer segments."""
    return revenue.segment_trend(read_fact(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and discount cost for each discount level."""
    return revenue.discount_impact(read_fact(spark, data_dir))


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and revenue lost to returns by category and region."""
    return revenue.return_rate(read_fact(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's monthly share of segment revenue and its return rate."""
    return revenue.payment_mix(read_fact(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year growth, overall and for branches active in both periods."""
    return branches.like_for_like_growth(read_fact(spark, data_dir))


def salesperson_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's region assignments with their date ranges."""
    return branches.salesperson_history(read_fact(spark, data_dir))


def category_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metrics per category, with year-over-year growth."""
    return products.category_yoy(read_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top products by revenue for each category and year."""
    return products.top_products(read_fact(spark, data_dir), places)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price and range effects."""
    return products.price_volume_bridge(read_fact(spark, data_dir))


def product_affinity(
    spark: SparkSession, data_dir: str, min_customers: int = 3
) -> DataFrame:
    """Find pairs of products bought by the same customers."""
    return products.product_affinity(read_fact(spark, data_dir), min_customers)


def customer_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and assign ABC classes."""
    return customers.abc_classes(read_fact(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue by first-purchase cohort."""
    return customers.cohorts(read_fact(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(read_fact(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline revenue, profit and customer KPIs."""
    return dashboard.executive_kpis(read_fact(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit and orders by year, quarter, month and day."""
    return dashboard.revenue_trend(read_fact(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, margin, orders, customers, headcount and revenue share by region."""
    return dashboard.region_performance(read_fact(spark, data_dir))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, discounts, units, margin and share of totals by category."""
    return dashboard.category_analysis(read_fact(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales, customers and revenue by customer segment."""
    return dashboard.segment_share(read_fact(spark, data_dir))


def dashboard_slices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the executive metrics for every filter combination to the `dashboard_slices` table."""
    slices = dashboard.filter_slices(read_fact(spark, data_dir))
    return save_table(
        slices, output_dir or scratch.create_scratch_folder(spark), "dashboard_slices"
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the `customer_sketches` table and use it to estimate distinct customers per period."""
    sketches = estimates.build_customer_sketches(read_fact(spark, data_dir))
    saved_sketches = save_table(
        sketches,
        output_dir or scratch.create_scratch_folder(spark),
        "customer_sketches",
    )
    return estimates.estimate_unique_customers(saved_sketches)


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per year, category and segment."""
    return estimates.estimate_sale_quantiles(read_fact(spark, data_dir))


def approx_frequent_customers(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate which customers account for at least `share` of each year's sales rows."""
    return estimates.estimate_frequent_customers(read_fact(spark, data_dir), share)
