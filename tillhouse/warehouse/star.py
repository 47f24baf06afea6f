"""The sales star schema: a fact table with date, product, salesperson and customer dimensions.

Dimensions are append-only, so surrogate keys stored by dashboards remain stable.
"""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.joins import Lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.schemas import FACT_COLUMNS, to_ddl
from tillhouse.session import run_concurrently
from tillhouse.sources import filesystem
from tillhouse.sources.tables import save_table, table_path
from tillhouse.sources.versioned import VersionedTable
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.views import REPORTED_COLUMNS, clean_transactions

# The natural key columns of each dimension. Key comparisons are null-safe.
DIMENSIONS = {
    "product": ["product_category", "product_name"],
    "salesperson": ["salesperson_id", "salesperson_name", "region"],
    "customer": ["customer_id", "customer_segment"],
}

_DATE_KEY = "year(txn_date) * 10000 + month(txn_date) * 100 + day(txn_date)"
_CALENDAR_PARTS = ("year", "quarter", "month")
_DIMENSION_COLUMNS = {
    "date": {
        "date_key": "int",
        "txn_date": "date",
        **dict.fromkeys(_CALENDAR_PARTS, "int"),
    },
    **{
        name: {
            f"{name}_key": "bigint",
            **{column: FACT_COLUMNS[column] for column in columns},
        }
        for name, columns in DIMENSIONS.items()
    },
}
_DIMENSION_ATTRIBUTES = {
    "txn_date",
    *(column for columns in DIMENSIONS.values() for column in columns),
}
_SALES_COLUMNS = {
    "date_key": "int",
    **{f"{name}_key": "bigint" for name in DIMENSIONS},
    **{
        name: FACT_COLUMNS[name]
        for name in REPORTED_COLUMNS
        if name not in _DIMENSION_ATTRIBUTES
    },
}
# Broadcasting a date, product or salesperson dimension this size is cheaper than shuffling sales.
_BROADCAST_BYTES = 16 << 20
_NEVER = -1


class StarSchema:
    """The tables `dim_date`, `dim_product`, `dim_salesperson`, `dim_customer` and `star_sales`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self.sales = VersionedTable(
            spark, table_path(data_dir, "star_sales"), _SALES_COLUMNS
        )

    def dimension(self, name: str) -> DataFrame:
        """Read the `date` dimension or one of `DIMENSIONS`, including its `<name>_key` column.

        The date dimension covers every day from the first sale to the last, with yyyyMMdd int keys.
        """
        path = table_path(self._data_dir, f"dim_{name}")
        paths = [path] if filesystem.exists(self._spark, path) else []
        return self._spark.read.schema(to_ddl(_DIMENSION_COLUMNS[name])).parquet(*paths)

    def register(self, warehouse: Warehouse) -> None:
        """Register the tables in the catalog. They must be stored under the `warehouse` root."""
        for name, columns in _DIMENSION_COLUMNS.items():
            warehouse.create_table(f"dim_{name}", columns)
            self._spark.catalog.refreshTable(warehouse.sql_name(f"dim_{name}"))
        self.sales.register(warehouse.sql_name("star_sales"))

    def publish(self, fact: DataFrame) -> None:
        """Append new dates and dimension members from the cleaned sales, then overwrite `star_sales`."""
        sales = clean_transactions(fact)
        dimension_jobs = (
            partial(self._add_members, name, sales) for name in DIMENSIONS
        )
        run_concurrently(self._spark, partial(self._add_days, sales), *dimension_jobs)
        # Join customers last, so the shuffle carries the other dimensions' keys, not their strings.
        for name, columns in DIMENSIONS.items():
            sales = self._lookup(name, columns).join(sales)
        keyed_sales = sales.selectExpr(
            "*", f"{_DATE_KEY} AS date_key", "string(year(txn_date)) AS part"
        )
        self.sales.switch(
            self.sales.state(), self.sales.write_aside(keyed_sales, gather=False), {}
        )

    def joined(self) -> DataFrame:
        """Return the sales table joined with its dimension attributes."""
        sales = self.sales.read()
        # Join customers first, so the shuffle happens before the other dimensions widen the rows.
        for name in reversed(DIMENSIONS):
            sales = self._lookup(name, [f"{name}_key"]).join(sales)
        dim_date = self.dimension("date").select("date_key", "txn_date")
        denormalized = Lookup(
            dim_date, ["date_key"], broadcast_bytes=_BROADCAST_BYTES
        ).join(sales, "left")
        return denormalized.select(
            *_SALES_COLUMNS, "txn_date", *chain(*DIMENSIONS.values())
        )

    def _lookup(self, name: str, join_keys: list[str]) -> Lookup:
        """Build a dimension lookup. Customers grow with sales, so they use a shuffle hash join."""
        broadcast_threshold = _NEVER if name == "customer" else _BROADCAST_BYTES
        return Lookup(
            self.dimension(name),
            join_keys,
            broadcast_bytes=broadcast_threshold,
            hint="shuffle_hash",
        )

    def _add_days(self, sales: DataFrame) -> None:
        existing = self.dimension("date")
        dates = sales.select("txn_date").union(existing.select("txn_date"))
        date_range = dates.selectExpr("sequence(min(txn_date), max(txn_date)) AS days")
        missing_dates = date_range.selectExpr("explode(days) AS txn_date").join(
            existing, "txn_date", "anti"
        )
        date_parts = (f"{part}(txn_date) AS {part}" for part in _CALENDAR_PARTS)
        new_rows = missing_dates.selectExpr(
            f"{_DATE_KEY} AS date_key", "txn_date", *date_parts
        )
        save_table(new_rows, self._data_dir, "dim_date", mode="append")

    def _add_members(self, name: str, sales: DataFrame) -> None:
        columns = DIMENSIONS[name]
        surrogate_key = f"{name}_key"
        existing = self.dimension(name)
        max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
        new_members = scratch.materialize(
            sales.select(*columns).distinct().subtract(existing.drop(surrogate_key))
        )
        numbered = with_row_number(new_members, columns, surrogate_key)
        new_rows = numbered.select(
            (F.col(surrogate_key) + max_key).alias(surrogate_key), *columns
        )
        save_table(new_rows, self._data_dir, f"dim_{name}", mode="append")
