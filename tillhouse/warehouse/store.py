"""The warehouse: Parquet tables under one folder, registered in the session's catalog.

The fact table is partitioned by the month in the source file name and by a hash of that name. All
rows from a file, including late-arriving sales, are stored in one partition, so checking for or
reloading a file touches only that partition. Every write first records the affected sale months
and their partitions in the table metadata. Only one job may write to a warehouse at a time.
"""

import hashlib
from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.functions.file_names import file_month_label
from tillhouse.functions.sales import SALE_MONTH
from tillhouse.functions.sql import is_in, literal, aliased_columns
from tillhouse.schemas import FACT_COLUMNS, LOG_COLUMNS, to_ddl
from tillhouse.sources import filesystem
from tillhouse.sources.tables import from_records, table_path
from tillhouse.sources.versioned import TableState, VersionedTable

FACT_STORE = "fact_store"
PARTITION = "drop_month"
DEFAULT_BUCKETS = 64

_PARTITION_BYTES = 1 << 30
# New rows are shuffled only if the write would otherwise produce too many or too small files.
_MAX_NEW_FILES_PER_PARTITION = 64
_MIN_ROWS_PER_FILE = 1_000
# A rewrite compacts its partitions if they average more than this many files each.
_MOST_FILES_PER_PARTITION = 128

PartitionMonths = list[tuple[str, str]]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for timestamping loads and log rows."""
    return datetime.now(UTC).replace(tzinfo=None)


def estimate_bucket_count(month_bytes: int) -> int:
    """Estimate the buckets per month needed to limit a single-file reload to about a gigabyte."""
    return 1 + month_bytes // _PARTITION_BYTES


def _source_file_predicate(
    names: Collection[str], loaded_at: datetime | None = None
) -> str:
    """Build a predicate matching rows from the given source files, optionally for a single load."""
    file_predicate = is_in("source_file", names)
    return (
        f"({file_predicate} AND loaded_at = {literal(loaded_at)})"
        if loaded_at
        else file_predicate
    )


def _partition_expr(file_name: str, buckets: int) -> str:
    return f"{file_month_label(file_name)} || '_' || pmod(hash({file_name}), {buckets})"


class Warehouse:
    """Opens the warehouse at `root`, creating any missing tables.

    Tables are registered in `database`, whose default name is derived from the root. `buckets` is
    the number of partitions per month for a new warehouse; use `rebucket` to change it later.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.database = (
            database or f"sales_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        fact_path = table_path(self.root, "fact_txns")
        self.store = VersionedTable(spark, fact_path, FACT_COLUMNS, PARTITION)
        self.buckets = self._settle_buckets(buckets)

        location = literal(f"{self.root}/catalog")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )
        self.create_table("run_log", LOG_COLUMNS)
        self.store.register(self.sql_name(FACT_STORE))

    def create_table(self, name: str, columns: Mapping[str, str]) -> None:
        """Register an external table under the root, unless it is already in the catalog."""
        path = table_path(self.root, name)
        if self.spark.catalog.tableExists(self.sql_name(name)):
            self._require_location(name, path)
            return
        filesystem.make_folder(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(name)} ({to_ddl(columns)}) USING parquet"
            f" LOCATION {literal(path)}"
        )

    def sql_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view in this warehouse."""
        return f"`{self.database}`.{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table or view in this warehouse."""
        return self.spark.table(self.sql_name(name))

    def sql(self, query: str) -> DataFrame:
        """Run a query, resolving unqualified table and view names against this warehouse."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(f"`{self.database}`")
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def run_log(self) -> DataFrame:
        """Read the run log."""
        return self.table("run_log")

    def fact(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the fact table, optionally limited to the given partitions."""
        df = self.table(FACT_STORE)
        if partitions is not None:
            df = df.filter(is_in(PARTITION, partitions))
        return df.drop(PARTITION)

    def fact_around(self, names: Collection[str]) -> DataFrame:
        """Read all rows in the partitions that the given source files map to."""
        return self.fact(set(self.partition_per_file(names).values()))

    def fact_of_months(self, months: Collection[str]) -> DataFrame:
        """Read the rows for the given `SALE_MONTH` values, pruning partitions without them."""
        months_by_partition = self.store.state().notes["months"]
        partitions = [
            partition
            for partition, sale_months in months_by_partition.items()
            if not set(sale_months).isdisjoint(months)
        ]
        return self.fact(partitions).filter(is_in(SALE_MONTH, months))

    def revision(self) -> int:
        """Return the fact table's revision number, which increases with every change."""
        return self.store.state().revision

    def months_changed_since(self, revision: int) -> list[str]:
        """Return the `SALE_MONTH` values with rows inserted or deleted after `revision`."""
        revision_by_month = self.store.state().notes["changed"]
        return sorted(
            month
            for month, last_revision in revision_by_month.items()
            if last_revision > revision
        )

    def rows_per_file(
        self, names: Collection[str], loaded_at: datetime
    ) -> dict[str, int]:
        """Count one load's stored rows for each given source file, omitting files with none."""
        rows = self.fact_around(names).filter(_source_file_predicate(names, loaded_at))
        return dict(rows.groupBy("source_file").count().collect())

    def partition_per_file(self, names: Collection[str]) -> dict[str, str]:
        """Map each source file name to its partition."""
        files = from_records(
            self.spark, [{"name": name} for name in names], {"name": "string"}
        )
        return dict(
            files.selectExpr("name", _partition_expr("name", self.buckets)).collect()
        )

    def append_log(self, rows: DataFrame) -> None:
        """Append rows to the run log."""
        rows.selectExpr(*LOG_COLUMNS).write.insertInto(self.sql_name("run_log"))

    def append_facts(self, rows: DataFrame) -> None:
        """Append rows to the fact table. Not atomic: an interruption may leave a partial write."""
        state = self.store.state()
        partitioned, partition_months = self._arriving(rows)
        self._note_changes(state, partition_months, {})
        self.store.append(partitioned)

    def hold_facts(self, rows: DataFrame, label: str) -> None:
        """Stage rows under a new label, hidden from readers until `release_facts` is called."""
        self.store.write_aside(
            self._placed(rows, self.buckets), version=f"_held/{label}"
        )

    def release_facts(self, label: str) -> None:
        """Commit the rows staged under `label`. Idempotent: repeated calls add them only once."""
        folders = self.store.folders_of(f"_held/{label}")
        if partition_months := self._places(self.store.read(folders)):
            self._note_changes(self.store.state(), partition_months, {})
            self.store.move_in(folders)

    def replace_files(self, names: Collection[str], rows: DataFrame) -> None:
        """Replace all fact rows from the given source files with `rows`."""
        is_replaced = _source_file_predicate(names)
        changed = self.fact_around(names).filter(is_replaced)
        self.rewrite(
            changed, lambda df: df.filter(f"{is_replaced} IS NOT TRUE"), added=rows
        )

    def undo_load(self, names: Collection[str], loaded_at: datetime) -> None:
        """Roll back one load of the given source files by deleting any rows it wrote."""
        self.store.sync_catalog()
        is_from_load = _source_file_predicate(names, loaded_at)
        changed = self.fact_around(names).filter(is_from_load)
        self.rewrite(changed, lambda df: df.filter(f"{is_from_load} IS NOT TRUE"))

    def rewrite(
        self,
        changed: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        added: DataFrame | None = None,
    ) -> None:
        """Atomically rewrite the affected partitions by applying `transform` to their rows.

        `changed` holds the `source_file` and `yearmonth` of the rows it inserts or deletes, and
        `added` holds extra rows to insert. Existing rows are written by the tasks that read them,
        so any rows that `transform` shuffles should be rebalanced with `gathered`.
        """
        state, partition_months = self.store.state(), self._places(changed)
        if added is not None:
            added, new_partition_months = self._arriving(added)
            partition_months += new_partition_months
        if partitions := {partition for partition, _ in partition_months}:
            existing = self.fact(partitions)
            rows = self._placed(transform(existing), self.buckets)
            if added is not None:
                rows = rows.unionByName(added)
            needs_compaction = len(
                existing.inputFiles()
            ) > _MOST_FILES_PER_PARTITION * len(partitions)
            folders = self.store.write_aside(
                rows, at_least=partitions, gather=needs_compaction
            )
            if unexpected_partitions := folders.keys() - partitions:
                raise ValueError(
                    f"Rows lie outside the rewritten partitions: {unexpected_partitions}"
                )
            self._note_changes(state, partition_months, folders)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance fact rows so that each table partition spans as few tasks as its size allows."""
        return (
            self._placed(rows, self.buckets)
            .hint("rebalance", PARTITION)
            .drop(PARTITION)
        )

    def rebucket(self, buckets: int) -> None:
        """Atomically rewrite the entire fact table with `buckets` partitions per month."""
        state = self.store.state()
        folders = self.store.write_aside(self._placed(self.fact(), buckets))
        months_by_partition = _merge_partition_months(
            {}, self._places(self.fact(), buckets)
        )
        self.store.switch(
            state,
            folders,
            state.notes | {"buckets": buckets, "months": months_by_partition},
        )
        self.buckets = buckets

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        partition = _partition_expr("source_file", buckets)
        return rows.selectExpr(*FACT_COLUMNS, f"{partition} AS {PARTITION}")

    def _places(self, rows: DataFrame, buckets: int | None = None) -> PartitionMonths:
        """Collect distinct (partition, sale month) pairs, bounded by the month and bucket counts."""
        return _list_partition_months(self._spread(rows, buckets or self.buckets))

    def _spread(self, rows: DataFrame, buckets: int) -> list[Row]:
        """Collect each `partition`'s sale `months`, row count (`sales`) and task count (`tasks`)."""
        with_task_id = rows.select(
            "source_file", "yearmonth", *aliased_columns(task="spark_partition_id()")
        )
        row_counts = with_task_id.groupBy(*with_task_id.columns).count()
        grouped = row_counts.groupBy(
            *aliased_columns(partition=_partition_expr("source_file", buckets))
        )
        agg_exprs = aliased_columns(
            months=f"collect_set({SALE_MONTH})",
            sales="sum(count)",
            tasks="size(collect_set(task))",
        )
        return grouped.agg(*agg_exprs).collect()

    def _arriving(self, rows: DataFrame) -> tuple[DataFrame, PartitionMonths]:
        """Return rows with a partition column, rebalanced if needed, and their partition months."""
        partition_stats = self._spread(rows, self.buckets)
        partitioned = self._placed(rows, self.buckets)
        max_files = min(
            _MAX_NEW_FILES_PER_PARTITION * len(partition_stats),
            sum(stats.sales for stats in partition_stats) // _MIN_ROWS_PER_FILE,
        )
        if sum(stats.tasks for stats in partition_stats) > max_files:
            partitioned = partitioned.hint("rebalance", PARTITION)
        return partitioned, _list_partition_months(partition_stats)

    def _note_changes(
        self,
        state: TableState,
        places: PartitionMonths,
        rewritten_folders: Mapping[str, str],
    ) -> None:
        folders = state.folders | rewritten_folders
        folders |= self.store.new_folders(
            {partition for partition, _ in places} - folders.keys()
        )
        metadata = {
            "months": _merge_partition_months(state.notes["months"], places),
            "changed": state.notes["changed"]
            | {month: state.revision + 1 for _, month in places},
        }
        self.store.switch(state, folders, state.notes | metadata)

    def _settle_buckets(self, requested_buckets: int | None) -> int:
        state = self.store.state()
        if state.revision:
            if requested_buckets not in (None, buckets := state.notes["buckets"]):
                raise ValueError(
                    f"The warehouse has {buckets} buckets per month, not {requested_buckets}"
                )
            return buckets
        path = table_path(self.root, "fact_txns")
        if any(not name.startswith("_") for name in filesystem.names(self.spark, path)):
            raise ValueError(
                f"{path} is a plain table; append its rows to a new warehouse"
            )
        buckets = requested_buckets or DEFAULT_BUCKETS
        self.store.switch(state, {}, {"buckets": buckets, "months": {}, "changed": {}})
        return buckets

    def _require_location(self, name: str, path: str) -> None:
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name(name)}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        if filesystem.qualify_path(self.spark, location) != path:
            raise ValueError(
                f"Database {self.database} belongs to another warehouse: {location}"
            )


def _list_partition_months(partition_stats: list[Row]) -> PartitionMonths:
    return [
        (stats.partition, month) for stats in partition_stats for month in stats.months
    ]


def _merge_partition_months(
    months_by_partition: Mapping[str, list[str]], places: PartitionMonths
) -> dict:
    """Return a copy of `months_by_partition` with the given (partition, sale month) pairs added."""
    merged = dict(months_by_partition)
    for partition, month in places:
        merged[partition] = sorted({*merged.get(partition, ()), month})
    return merged
