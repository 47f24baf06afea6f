"""The materialized table of monthly metrics by region, category and segment."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import rounded_mean, total
from tillhouse.functions.sales import BOOKED_MONTH, HAS_POSITIVE_PRICE, SALE_MONTH
from tillhouse.operators.distinct import DistinctCount, summarise
from tillhouse.schemas import FACT_COLUMNS
from tillhouse.sources.tables import table_path
from tillhouse.sources.versioned import VersionedTable
from tillhouse.warehouse.store import Warehouse

TABLE = "monthly_analytics"

_STORE, _PERIOD = "analytics_store", "period"
_KEYS = (*BOOKED_MONTH, "region", "product_category", "customer_segment")
# Data type and aggregate expression of each metric.
_METRICS = {
    "total_transactions": ("bigint", DistinctCount("transaction_id")),
    "total_units": ("bigint", "sum(units_sold)"),
    "total_gross_revenue": ("double", total("gross_revenue")),
    "total_discount": ("double", total("discount_amount")),
    "total_net_revenue": ("double", total("net_revenue")),
    "total_profit": ("double", total("gross_profit")),
    "avg_margin_pct": ("double", rounded_mean("profit_margin_pct")),
    "return_count": ("bigint", "count_if(return_flag)"),
    "active_salespeople": ("bigint", DistinctCount("salesperson_id")),
}
_COLUMNS = {
    **{key: FACT_COLUMNS[key] for key in _KEYS},
    **{name: data_type for name, (data_type, _) in _METRICS.items()},
}


def monthly_analytics(fact: DataFrame) -> DataFrame:
    """Compute the monthly metrics from keys and units as stored, without the views' cleanup."""
    metrics = {name: expr for name, (_, expr) in _METRICS.items()}
    return summarise(fact.filter(HAS_POSITIVE_PRICE), _KEYS, metrics, wide_keys=True)


def get_analytics_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Return the `monthly_analytics` table in `data_dir`, partitioned by sale month."""
    return VersionedTable(spark, table_path(data_dir, TABLE), _COLUMNS, _PERIOD)


def rebuild_table(
    table: VersionedTable, fact: DataFrame, revision: int | None = None
) -> list[str]:
    """Atomically create or overwrite the table, and return the months written.

    `revision` is the revision of the warehouse that `fact` is read from.
    """
    state = table.state()
    folders = table.write_aside(_aggregate_by_period(fact))
    table.switch(state, folders, {"revision": revision})
    return sorted(folders)


def open_analytics(warehouse: Warehouse) -> VersionedTable:
    """Register the warehouse's analytics table as `monthly_analytics` and return it."""
    table = get_analytics_table(warehouse.spark, warehouse.root)
    store_name = warehouse.sql_name(_STORE)
    table.register(store_name)
    view_definition = (
        f"{warehouse.sql_name(TABLE)} AS SELECT {', '.join(_COLUMNS)} FROM {store_name}"
    )
    warehouse.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_definition}")
    return table


def rebuild_analytics(warehouse: Warehouse) -> list[str]:
    """Run a full refresh of the warehouse's analytics table with `rebuild_table`."""
    return rebuild_table(
        open_analytics(warehouse), warehouse.fact(), warehouse.revision()
    )


def update_analytics(warehouse: Warehouse) -> list[str]:
    """Overwrite the months that changed since the last refresh, and return them.

    Distinct counts are not additive, so each changed month is recomputed in full. Only the fact
    table partitions containing those months are read.
    """
    table = open_analytics(warehouse)
    state = table.state()
    revision = warehouse.revision()
    if not state.notes.get("revision"):
        return rebuild_table(table, warehouse.fact(), revision)
    if months := warehouse.months_changed_since(state.notes["revision"]):
        unchanged_folders = {
            month: folder
            for month, folder in state.folders.items()
            if month not in months
        }
        staged_folders = table.write_aside(
            _aggregate_by_period(warehouse.fact_of_months(months))
        )
        table.switch(state, unchanged_folders | staged_folders, {"revision": revision})
    return months


def _aggregate_by_period(fact: DataFrame) -> DataFrame:
    return monthly_analytics(fact).selectExpr("*", f"{SALE_MONTH} AS {_PERIOD}")
