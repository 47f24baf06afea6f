"""Queries that run the views and warehouse jobs against the tables in a data folder.

The data folder is never modified. Jobs do a dry run on a copy in the scratch folder; to modify a
real warehouse, call the underlying functions or use the command line.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.cleaning.chain import clean
from tillhouse.functions.sales import HAS_POSITIVE_PRICE, SALE_MONTH
from tillhouse.functions.sql import is_in, literal
from tillhouse.sources import filesystem
from tillhouse.sources.tables import read_fact, read_log, read_table, table_path
from tillhouse.warehouse import analytics, corrections, views
from tillhouse.warehouse.star import DIMENSIONS, StarSchema
from tillhouse.warehouse.store import Warehouse, estimate_bucket_count


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, table: str = "fact_txns", months: int = 36
) -> Warehouse:
    """Create an empty warehouse with buckets sized for `table`, which spans about `months`."""
    size_bytes = filesystem.get_folder_size(spark, table_path(data_dir, table))
    return Warehouse(
        spark,
        scratch.create_scratch_folder(spark),
        buckets=estimate_bucket_count(size_bytes // months),
    )


def clean_transactions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a positive price, after cleanup of region, product name and units."""
    return views.clean_transactions(read_fact(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit, units, orders, customers and margin."""
    return views.monthly_summary(read_fact(spark, data_dir))


def salesperson_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's monthly revenue against target, with a performance band."""
    return views.salesperson_performance(read_fact(spark, data_dir))


def run_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log with each run's rejection rate and the time since the previous run."""
    return views.run_log_details(read_log(spark, data_dir))


def warehouse_setup_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a warehouse, rerun its setup, and return the size of each table and view."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.append_facts(read_fact(spark, data_dir))
    warehouse.append_log(read_log(spark, data_dir))
    views.publish_views(warehouse)
    reopened = Warehouse(spark, warehouse.root)
    views.publish_views(reopened)
    return views.get_object_sizes(reopened)


def monthly_analytics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the `monthly_analytics` table from the full fact table."""
    table = analytics.get_analytics_table(
        spark, output_dir or scratch.create_scratch_folder(spark)
    )
    analytics.rebuild_table(table, read_fact(spark, data_dir))
    return table.read()


def monthly_analytics_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Build the analytics table as of `cutoff`, update it incrementally, and flag refreshed rows."""
    sales = read_fact(spark, data_dir).filter(HAS_POSITIVE_PRICE)
    is_before_cutoff = f"loaded_at < {literal(cutoff)}"
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.append_facts(sales.filter(is_before_cutoff))
    analytics.rebuild_analytics(warehouse)
    warehouse.append_facts(sales.filter(f"({is_before_cutoff}) IS NOT TRUE"))
    is_refreshed = is_in(SALE_MONTH, analytics.update_analytics(warehouse))
    return warehouse.table(analytics.TABLE).withColumn(
        "refreshed", F.expr(is_refreshed)
    )


def sales_star_schema(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Publish the star schema as of `cutoff`, then in full, and join sales to their dimensions."""
    fact = read_fact(spark, data_dir)
    star = StarSchema(spark, scratch.create_scratch_folder(spark))
    star.publish(fact.filter(f"loaded_at < {literal(cutoff)}"))
    star.publish(fact)
    return star.joined().select(
        "transaction_id",
        *(f"{name}_key" for name in ["date", *DIMENSIONS]),
        "txn_date",
        *(column for columns in DIMENSIONS.values() for column in columns),
        *("units_sold", "net_revenue", "source_file"),
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned `drop_rows` into the fact table, and report each sale's merge action."""
    fact = read_fact(spark, data_dir)
    merge = corrections.SalesMerge(
        fact, clean(read_table(spark, data_dir, "drop_rows"))
    )
    return corrections.write_corrected(
        fact, merge, scratch.create_scratch_folder(spark)
    ).select(
        "transaction_id",
        "txn_date",
        "customer_id",
        "units_sold",
        "net_revenue",
        "return_flag",
        "source_file",
        "merge_action",
    )


def merge_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how merging the cleaned `drop_rows` would change each month's reported revenue."""
    fact = read_fact(spark, data_dir)
    merge = corrections.SalesMerge(
        fact, clean(read_table(spark, data_dir, "drop_rows"))
    )
    return merge.restatement(fact)


def remove_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest load of each file, and report per-file totals before and after."""
    fact = read_fact(spark, data_dir)
    repair = corrections.DuplicateLoadRepair(fact)
    return corrections.write_corrected(
        fact, repair, scratch.create_scratch_folder(spark)
    )
