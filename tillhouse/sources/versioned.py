"""A partitioned Parquet table that can replace multiple partitions atomically.

New data is staged first. A small manifest file then commits each partition's folder, and the
catalog locations are updated to match. If a job is interrupted, readers see either the old rows
or the new ones. Superseded folders are retained for active readers; `obsolete` lists them.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal
from tillhouse.schemas import WRITE_OPTIONS, to_ddl
from tillhouse.session import changed_settings
from tillhouse.sources import filesystem

_STATE, _VERSIONS = "_state", "_versions"
_FIRST_VERSION = f"{_VERSIONS}/first"
_PARQUET_OPTIONS = WRITE_OPTIONS | {"compression": "zstd"}
# Maximum open output files per task. A task sorts its rows only if it has more partitions.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


class TableState(NamedTuple):
    """A table revision: each partition's folder, plus caller-defined metadata in `notes`."""

    revision: int
    folders: dict[str, str]
    notes: dict


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether a `VersionedTable` exists at `path`."""
    return filesystem.exists(spark, f"{path}/{_STATE}")


class VersionedTable:
    """A versioned table at `path`. Values of the `partition` column must not need escaping."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition: str = "part",
    ):
        self._spark = spark
        self._path = filesystem.qualify_path(spark, path)
        self._columns = columns
        self._partition = partition
        self._sql_name: str | None = None
        self._in_catalog: dict[str, str] = {}

    def state(self) -> TableState:
        """Return the current table state. Revision 0 means nothing has been committed."""
        revision = max(self._revisions(), default=0)
        if not revision:
            return TableState(0, {}, {})
        manifest = filesystem.read_text(self._spark, self._note(revision))
        return TableState(revision, **json.loads(manifest))

    def read(self, folders: Mapping[str, str] | None = None) -> DataFrame:
        """Read the current table, or the given staged folders."""
        selected = self.state().folders if folders is None else folders
        paths = (f"{self._path}/{folder}" for folder in selected.values())
        return self._spark.read.schema(to_ddl(self._columns)).parquet(*paths)

    def write_aside(
        self,
        df: DataFrame,
        at_least: Collection[str] = (),
        version: str | None = None,
        gather: bool = True,
    ) -> dict[str, str]:
        """Stage `df` without exposing it to readers, and return each partition's folder.

        Partitions in `at_least` get a folder even if they are empty. With `gather=False` there is
        no shuffle, and each task writes a file to every partition it has rows for.
        """
        version = version or f"{_VERSIONS}/{uuid.uuid4().hex}"
        output_df = df.select(*self._columns, self._partition)
        if gather:
            output_df = output_df.hint("rebalance", self._partition)
        writer = output_df.write.options(**_PARQUET_OPTIONS).partitionBy(
            self._partition
        )
        with (
            nullcontext()
            if gather
            else changed_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF)
        ):
            writer.parquet(f"{self._path}/{version}")
        staged_folders = self.folders_of(version)
        return staged_folders | self.new_folders(
            set(at_least) - staged_folders.keys(), version
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to existing partitions of the registered table, without a shuffle."""
        with changed_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            df.select(*self._columns, self._partition).write.insertInto(self._sql_name)

    def folders_of(self, version: str) -> dict[str, str]:
        """Return the folder of each partition staged under `version`."""
        prefix = f"{self._partition}="
        names = filesystem.names(self._spark, f"{self._path}/{version}")
        return {
            n.removeprefix(prefix): f"{version}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def new_folders(
        self, partitions: Collection[str], version: str = _FIRST_VERSION
    ) -> dict:
        """Create an empty folder for each of the given partitions."""
        folders = {
            value: f"{version}/{self._partition}={value}" for value in partitions
        }
        for folder in folders.values():
            filesystem.make_folder(self._spark, f"{self._path}/{folder}")
        return folders

    def switch(
        self, base: TableState, folders: Mapping[str, str], metadata: Mapping
    ) -> None:
        """Atomically commit `folders` as a new revision. The table must be unchanged since `base`."""
        manifest = json.dumps({"folders": folders, "notes": metadata})
        filesystem.write_text_atomic(
            self._spark, self._note(base.revision + 1), manifest
        )
        self.sync_catalog()

    def move_in(self, folders: Mapping[str, str]) -> None:
        """Move staged files into the table's existing partitions. Idempotent."""
        target_folders = self.state().folders
        for partition, folder in folders.items():
            source = f"{self._path}/{folder}"
            target = f"{self._path}/{target_folders[partition]}"
            for name in filesystem.names(self._spark, source):
                filesystem.move(self._spark, f"{source}/{name}", f"{target}/{name}")
        self.sync_catalog()

    def register(self, table_name: str) -> None:
        """Register the table in the catalog so SQL can read it and append to its partitions."""
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in _PARQUET_OPTIONS.items()
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(self._columns)}) USING parquet"
            f" OPTIONS ({options}) PARTITIONED BY ({self._partition} string)"
            f" LOCATION {literal(f'{self._path}/{_FIRST_VERSION}')}"
        )
        self._sql_name = table_name
        self.sync_catalog()

    def sync_catalog(self) -> None:
        """Sync the catalog's partitions with the latest revision, whichever job committed it."""
        if not self._sql_name:
            return
        folders = self.state().folders
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._sql_name}").collect()
        registered = {spec.partition("=")[2] for (spec,) in partition_rows}

        def alter_table(action: str) -> None:
            self._spark.sql(f"ALTER TABLE {self._sql_name} {action}")

        def partition_clause(partition: str) -> str:
            return f"PARTITION ({self._partition} = {literal(partition)})"

        def location_clause(partition: str) -> str:
            return f"LOCATION {literal(f'{self._path}/{folders[partition]}')}"

        if added := folders.keys() - registered:
            alter_table(
                "ADD "
                + " ".join(
                    f"{partition_clause(value)} {location_clause(value)}"
                    for value in added
                )
            )
        for value in folders.keys() & registered:
            has_moved = not folders[value].startswith(_FIRST_VERSION)
            if has_moved and folders[value] != self._in_catalog.get(value):
                alter_table(f"{partition_clause(value)} SET {location_clause(value)}")
        if removed := registered - folders.keys():
            alter_table("DROP " + ", ".join(map(partition_clause, removed)))
        self._in_catalog = folders
        self._spark.catalog.refreshTable(self._sql_name)

    def obsolete(self) -> list[str]:
        """List unreferenced folders and old manifests, safe to delete while no job is running."""
        state = self.state()
        in_use = set(state.folders.values())
        versions = filesystem.names(self._spark, f"{self._path}/{_VERSIONS}")
        folders = (
            f
            for version in versions
            for f in self.folders_of(f"{_VERSIONS}/{version}").values()
        )
        old_manifests = [
            self._note(rev) for rev in self._revisions() if rev < state.revision
        ]
        return sorted(
            [f"{self._path}/{f}" for f in folders if f not in in_use] + old_manifests
        )

    def _revisions(self) -> list[int]:
        names = filesystem.names(self._spark, f"{self._path}/{_STATE}")
        return [int(name) for name in names if name.isdigit()]

    def _note(self, revision: int) -> str:
        return f"{self._path}/{_STATE}/{revision}"
