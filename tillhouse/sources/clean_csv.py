"""Read and write cleaned sales as CSV, with one `file=<name>` partition per source file.

Each part file has a header and the fact table columns, with ISO dates and timestamps.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql import is_in, literal, aliased_columns
from tillhouse.schemas import FACT_COLUMNS, to_ddl
from tillhouse.sources import filesystem
from tillhouse.sources.tables import from_records
from tillhouse.workers import Batches, map_batches

# About 128 MB of text. A source file with fewer rows produces exactly one part file.
ROWS_PER_PART = 500_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# On a local filesystem Hadoop writes a hidden checksum for each part file, and then rejects
# files that have been edited manually.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Names that appear verbatim in a partition path. Spark escapes others.
_SAFE_NAME_PATTERN = re.compile(r"[\w .()-]+", re.ASCII)


def write_clean_csv(
    sales: DataFrame,
    folder: str,
    row_counts: Mapping[str, int],
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Overwrite the partitions of the source files in `row_counts`.

    `row_counts` maps each file name to its number of rows in `sales`. A file with no rows gets a
    header-only CSV. Other partitions are left unchanged.
    """
    spark = sales.sparkSession

    def get_num_partitions(names: Collection[str]) -> int:
        total_rows = sum(row_counts[name] for name in names)
        return max(spark.sparkContext.defaultParallelism, total_rows // rows_per_part)

    output_uri = filesystem.qualify_path(spark, folder)
    small_files = [
        name for name, count in row_counts.items() if 0 < count <= rows_per_part
    ]
    new_files = _find_new_local_files(spark, output_uri, small_files)
    other_files = [
        name for name, count in row_counts.items() if count and name not in new_files
    ]
    is_other_file = is_in("source_file", other_files) if new_files else "true"
    if new_files:
        _write_new_local_files(
            sales.filter(f"NOT {is_other_file}").repartition(
                get_num_partitions(new_files), "source_file"
            ),
            output_uri,
        )
    if other_files:
        part_number = F.expr(_part_number_expr(row_counts, rows_per_part))
        partitioned_sales = sales.filter(is_other_file).repartition(
            get_num_partitions(other_files), "source_file", part_number
        )
        _write(
            partitioned_sales.selectExpr(*FACT_COLUMNS, "source_file AS file"),
            folder,
            header=True,
        )
    if empty_files := [
        {"file": name} for name, count in row_counts.items() if not count
    ]:
        header_columns = aliased_columns(
            **{name: literal(name) for name in FACT_COLUMNS}
        )
        empty_files_df = from_records(spark, empty_files, {"file": "string"})
        _write(empty_files_df.select(*header_columns, "file"), folder, header=False)


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows in `folder` exactly as `write_clean_csv` wrote them."""
    paths = [folder] if filesystem.exists(spark, folder) else []
    reader = spark.read.schema(to_ddl(FACT_COLUMNS)).options(**_CSV_OPTIONS)
    return reader.csv(paths, header=True, recursiveFileLookup=True, mode="FAILFAST")


def read_clean_lines(
    spark: SparkSession, folder: str, names: Collection[str]
) -> DataFrame:
    """Read the output for the given source files as `(line, file)` rows, excluding headers."""
    lines = spark.read.schema("line string, file string").text(
        folder, lineSep=_CSV_OPTIONS["lineSep"]
    )
    return lines.filter(
        f"{is_in('file', names)} AND line != '{','.join(FACT_COLUMNS)}'"
    )


def _part_number_expr(row_counts: Mapping[str, int], rows_per_part: int) -> str:
    """Build SQL that hashes the rows of large source files to a part number.

    Part counts are rounded up to a power of two, so a few CASE branches cover all files.
    """
    files_by_part_count = defaultdict(list)
    for name, count in row_counts.items():
        if count > rows_per_part:
            files_by_part_count[
                1 << ((count - 1) // rows_per_part).bit_length()
            ].append(name)
    row_hash = f"xxhash64({', '.join(FACT_COLUMNS)})"
    when_clauses = " ".join(
        f"WHEN {is_in('source_file', names)} THEN pmod({row_hash}, {part_count})"
        for part_count, names in files_by_part_count.items()
    )
    return f"CASE {when_clauses} END" if when_clauses else "0L"


def _find_new_local_files(
    spark: SparkSession, output_uri: str, names: Collection[str]
) -> set[str]:
    """Return the names that need no escaping and have no partition yet, if the output is local."""
    if not output_uri.startswith("file:"):
        return set()
    existing = set(filesystem.names(spark, output_uri))
    return {
        name
        for name in names
        if _SAFE_NAME_PATTERN.fullmatch(name) and f"file={name}" not in existing
    }


def _write_new_local_files(sales: DataFrame, output_uri: str) -> None:
    """Write one local part file per source file, directly from the task that holds all its rows.

    Without its native library, Hadoop would spawn a process per file and directory to set
    permissions. Each part is written to a hidden temporary file and atomically renamed to a fixed
    name, so task retries are idempotent.
    """
    folder = output_uri.removeprefix("file:")
    header = ",".join(FACT_COLUMNS).encode() + b"\n"
    csv_line = F.concat(
        F.to_csv(F.struct(*FACT_COLUMNS), _CSV_OPTIONS), F.lit("\n")
    ).cast("binary")
    lines = sales.sortWithinPartitions("source_file").select(
        "source_file", csv_line.alias("line")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in groupby(rows, itemgetter(0)):
            temp_path = Path(folder, f"file={name}", f".{uuid.uuid4().hex}")
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as part_file:
                part_file.write(header)
                part_file.writelines(line for _, line in file_rows)
            temp_path.replace(temp_path.with_name("part-00000.csv"))
        return iter(())

    map_batches(lines, write_partition, "written int").collect()


def _write(df: DataFrame, folder: str, header: bool) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS).partitionBy("file").csv(
        folder, header=header
    )
