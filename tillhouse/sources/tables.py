"""Parquet I/O for the named input tables in a data folder and the tables that jobs maintain."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.sql import is_in
from tillhouse.schemas import WRITE_OPTIONS
from tillhouse.sources import filesystem
from tillhouse.sources.versioned import VersionedTable, is_versioned

TABLES = {
    "drop_files": schemas.LISTING_COLUMNS,
    "drop_lines": schemas.LINE_COLUMNS,
    "drop_rows": schemas.RAW_ROW_COLUMNS,
    "stage_lines": schemas.LINE_COLUMNS,
    "fact_txns": schemas.FACT_COLUMNS,
    "run_log": schemas.LOG_COLUMNS,
}

_PERIOD_COLUMN = "period"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path within a data folder, such as a warehouse root."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema."""
    columns = TABLES[name]
    path = table_path(data_dir, name)
    if is_versioned(spark, path):
        return VersionedTable(spark, path, columns).read()
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path).selectExpr(*columns)


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from a data folder."""
    return read_table(spark, data_dir, "fact_txns")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run log from a data folder."""
    return read_table(spark, data_dir, "run_log")


def from_records(
    spark: SparkSession, records: Sequence[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid a Python worker."""
    table = pa.table({name: [record[name] for record in records] for name in columns})
    return spark.createDataFrame(table, schemas.to_ddl(columns))


def save_table(
    df: DataFrame, data_dir: str, name: str, mode: str = "overwrite"
) -> DataFrame:
    """Write `df` to a table, overwriting it by default, and return the saved table."""
    path = table_path(data_dir, name)
    df.write.mode(mode).options(**WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PeriodTable:
    """A table partitioned by calendar period, so updates rewrite only the affected partitions.

    `period` is a SQL expression over the table's columns that must return a non-empty string.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        columns: Mapping[str, str],
        period: str,
    ):
        self.spark = spark
        self.path = table_path(data_dir, name)
        self._columns = columns
        self._period = period

    def read(self, periods: Sequence[str | None] | None = None) -> DataFrame:
        """Read the given periods (default: all). Returns no rows if the table does not exist."""
        schema = schemas.to_ddl({**self._columns, _PERIOD_COLUMN: "string"})
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        df = self.spark.read.schema(schema).parquet(*paths)
        if periods is not None:
            df = df.filter(is_in(_PERIOD_COLUMN, periods))
        return df.drop(_PERIOD_COLUMN)

    def periods_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct periods in `df`. Calendar periods have low cardinality."""
        return [
            period for (period,) in df.selectExpr(self._period).distinct().collect()
        ]

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(df, "static")

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._write(df, "dynamic")

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> list[str | None]:
        """Upsert rows by key and return the affected periods. Idempotent."""
        periods = self.periods_of(changes)
        if periods:
            changed_keys = changes.select(F.struct(*keys).alias("_key"))
            unchanged_df = self.read(periods).join(
                changed_keys, F.struct(*keys) == changed_keys["_key"], "anti"
            )
            self.replace_periods(unchanged_df.unionByName(changes))
        return periods

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        (
            df.selectExpr(*self._columns, f"{self._period} AS {_PERIOD_COLUMN}")
            .hint("rebalance", _PERIOD_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(_PERIOD_COLUMN)
            .parquet(self.path)
        )
