"""Line reader for a folder of text files. Large files are split and read in parallel."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import is_in, literal, aliased_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import LISTING_COLUMNS, to_ddl
from tillhouse.sources import filesystem
from tillhouse.sources.direct import DirectFolder
from tillhouse.sources.filesystem import FileEntry
from tillhouse.sources.tables import from_records
from tillhouse.workers import Batches, map_batches

# Files are processed in batches to limit how much per-file metadata is held or broadcast.
MAX_BATCH_FILES = 20_000

# Recursive lookup disables Spark's partition discovery on subfolders.
SCAN_OPTIONS = {"recursiveFileLookup": "true"}

_HIDDEN_PREFIXES = ("_", ".")
_SPLIT_BYTES = 128 << 20
_LINE_BATCH_SIZE = 10_000
_LINE_COLUMNS = {
    "file_name": "string",
    "split": "bigint",
    "position": "bigint",
    "line": "string",
}
_FIRST_LINE_COLUMNS = dict.fromkeys(["file_name", "line", "error"], "string")


@dataclass(frozen=True)
class TextFolder:
    """The text files directly under `path`. Subfolders, such as an archive, are ignored.

    Set `escaped_names` if file names are percent-encoded on delivery, which lets senders use names
    that the file system would reject.
    """

    spark: SparkSession
    path: str
    escaped_names: bool = False

    def takes(self, name: str) -> bool:
        """Return whether `name` is a data file, not a checksum or a marker such as `_SUCCESS`."""
        return name.endswith(".csv") or not name.startswith(_HIDDEN_PREFIXES)

    def listing(self, only: str = "*") -> "Listing":
        """List the folder's current data files whose names match the glob pattern `only`."""
        direct = DirectFolder.reach(filesystem.to_uri(self.spark, self.path))
        all_files = (
            direct.files() if direct else filesystem.files(self.spark, self.path)
        )
        entries = {
            unquote(entry.name) if self.escaped_names else entry.name: entry
            for entry in all_files
            if self.takes(entry.name)
        }
        return Listing(
            self, direct, {n: e for n, e in entries.items() if fnmatchcase(n, only)}
        )

    def with_file_names(self, scan: DataFrame) -> DataFrame:
        """Filter a scan to the folder's top-level files and add `file_name`."""
        prefix = literal(filesystem.to_uri(self.spark, self.path).rstrip("/") + "/")
        name_expr = _url_decode_name("_metadata.file_name")
        top_level_df = scan.filter(
            f"_metadata.file_path = concat({prefix}, _metadata.file_name)"
        )
        return top_level_df.select(
            "*",
            *aliased_columns(
                file_name=(
                    _url_decode_name(name_expr) if self.escaped_names else name_expr
                )
            ),
        )


@dataclass(frozen=True)
class Listing:
    """A snapshot of a folder's file entries, keyed by name."""

    folder: TextFolder
    direct: DirectFolder | None
    entries: Mapping[str, FileEntry]

    def names(self) -> list[str]:
        """Return the sorted file names."""
        return sorted(self.entries)

    def files(self) -> DataFrame:
        """Return `(file_name, size_bytes, modified_at)` for each file, with timestamps in UTC."""
        records = [
            {
                "file_name": name,
                "size_bytes": entry.size,
                "modified_at": entry.modified_at,
            }
            for name, entry in self.entries.items()
        ]
        return from_records(self.folder.spark, records, LISTING_COLUMNS)

    @cached_property
    def beyond_scans(self) -> set[str]:
        """File names that Spark scans skip or reject, such as `_late.csv` or `09:30.csv`."""
        entries = self.entries.items()
        return {
            name
            for name, file in entries
            if file.name.startswith(_HIDDEN_PREFIXES) or ":" in file.name
        }

    def lines(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the named files (default: all) as `(file_name, split, position, line)`.

        Lines end in LF or CRLF; a lone CR is treated as data. `split` is the starting byte offset
        of the task's split, and `position` increases by one per line within it. Other files are
        pruned from the listing and never opened.
        """
        requested = set(self.entries if names is None else names)
        scanned = self._scan.filter(
            is_in("file_name", requested - self.beyond_scans)
        ).select(
            "file_name",
            *aliased_columns(
                split="_metadata.file_block_start",
                position="monotonically_increasing_id()",
                line=r"if(endswith(value, '\r'), left(value, length(value) - 1), value)",
            ),
        )
        unscannable = requested & self.beyond_scans
        return (
            scanned.union(self._lines_read_directly(unscannable))
            if unscannable
            else scanned
        )

    def first_lines(self, names: Collection[str]) -> DataFrame:
        """Return `(file_name, line, error)` for each named file that is non-empty or unreadable.

        Tasks open the files directly and stop after the first line. Falls back to a Spark scan
        only when Arrow cannot access the storage.
        """
        if self.direct is None:
            first_splits = (
                self.lines(names).filter("split = 0").select("file_name", "line")
            )
            return map_batches(
                first_splits, _take_first_line_per_file, to_ddl(_FIRST_LINE_COLUMNS)
            )
        direct = self.direct

        def read_first_line(file: dict) -> Iterator[dict]:
            try:
                yield from (
                    file | {"line": line}
                    for line in direct.lines(file["stored"], end=0)
                )
            except OSError as error:
                yield file | {"error": str(error)}

        def read_files(batches: Batches) -> Batches:
            for batch in batches:
                rows = [
                    row for file in batch.to_pylist() for row in read_first_line(file)
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(_FIRST_LINE_COLUMNS))

        return map_batches(
            self._splits(dict.fromkeys(names, [0])),
            read_files,
            to_ddl(_FIRST_LINE_COLUMNS),
        )

    @cached_property
    def _scan(self) -> DataFrame:
        reader = self.folder.spark.read.options(**SCAN_OPTIONS, lineSep="\n")
        return self.folder.with_file_names(reader.text(self.folder.path))

    def _lines_read_directly(self, names: Collection[str]) -> DataFrame:
        if self.direct is None:
            raise OSError(
                f"In this store, Spark cannot read a file named {min(names)}; rename it."
            )
        direct, split_size = self.direct, _SPLIT_BYTES

        def read_splits(batches: Batches) -> Batches:
            for split in (row for batch in batches for row in batch.to_pylist()):
                start = split["split"]
                lines = enumerate(
                    direct.lines(split["stored"], start, start + split_size)
                )
                for chunk in batched(lines, _LINE_BATCH_SIZE):
                    rows = [
                        (split["file_name"], start, *indexed_line)
                        for indexed_line in chunk
                    ]
                    yield pa.record_batch([*map(list, zip(*rows))], list(_LINE_COLUMNS))

        offsets_by_file = {
            name: range(0, self.entries[name].size, split_size) for name in names
        }
        return map_batches(
            self._splits(offsets_by_file), read_splits, to_ddl(_LINE_COLUMNS)
        )

    def _splits(self, offsets_by_file: Mapping[str, Collection[int]]) -> DataFrame:
        records = [
            {"file_name": name, "stored": self.entries[name].name, "split": start}
            for name, offsets in offsets_by_file.items()
            for start in offsets
        ]
        columns = {"file_name": "string", "stored": "string", "split": "bigint"}
        return from_records(self.folder.spark, records, columns)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` per file to materialized `Listing.lines` rows, without sorting them."""
    splits = lines.groupBy("file_name", "split").agg(
        *aliased_columns(n="count(*)", start="min(position)")
    )
    lines_before = "sum(n) OVER (PARTITION BY file_name ORDER BY split) - n"
    offsets = splits.select(
        "file_name", "split", *aliased_columns(offset=f"{lines_before} + 1 - start")
    )
    joined_df = join_lookup(lines, offsets, ["file_name", "split"])
    return joined_df.selectExpr(*lines.columns, "position + offset AS line_no")


def _take_first_line_per_file(batches: Batches) -> Batches:
    """Yield each file's first line. Relies on a task receiving its split's lines in order."""
    seen = set()
    for batch in batches:
        names = set(batch["file_name"].unique().to_pylist()) - seen
        seen |= names
        indexes = pa.array(
            [batch["file_name"].index(name).as_py() for name in names], pa.int64()
        )
        yield batch.take(indexes).append_column(
            "error", pa.nulls(len(names), pa.string())
        )


def _url_decode_name(name: str) -> str:
    return f"if(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"
