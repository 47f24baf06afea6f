"""Entry points that run the models on the `fact_txns` table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    anomalies,
    clusters,
    discounts,
    forecast,
    product_names,
    returns,
)
from tillhouse.sources.tables import read_fact


def revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Backtest each category's forecast against actual revenue for the latest months."""
    return forecast.backtest_revenue(read_fact(spark, data_dir), horizon)


def revenue_outlook(
    spark: SparkSession, data_dir: str, horizon: int = 3, as_of: date | None = None
) -> DataFrame:
    """Forecast category revenue for the months after `as_of` (default: latest delivered month)."""
    return forecast.forecast_revenue(read_fact(spark, data_dir), horizon, as_of)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the extra units per sale for each discount point, by category and segment."""
    return discounts.fit_discount_response(read_fact(spark, data_dir))


def return_risk(
    spark: SparkSession, data_dir: str, scored_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the return probability of sales from `scored_from` on, training on earlier sales."""
    return returns.predict_return_risk(read_fact(spark, data_dir), scored_from)


def product_name_recovery(
    spark: SparkSession, data_dir: str, tested_from: date = date(2024, 12, 1)
) -> DataFrame:
    """Suggest product names for unnamed sales and for a holdout set of the latest named sales."""
    return product_names.suggest_names(read_fact(spark, data_dir), tested_from)


def customer_clusters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value."""
    return clusters.cluster_customers(read_fact(spark, data_dir), count)


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales by how anomalous their price, units and discount are within their peer groups."""
    return anomalies.rank_anomalies(read_fact(spark, data_dir))
