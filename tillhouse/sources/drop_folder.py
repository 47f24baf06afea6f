"""Reader for the drop folder, where branches deliver CSV files with varying headers.

Spark's CSV reader applies a schema by position, so a file with reordered columns would silently
load incorrect data. This module validates each header and maps fields by name, for all files
in a single query plan.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.csv_fields import is_blank, is_well_quoted, split_fields
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.projection import with_pushdown_barrier
from tillhouse.schemas import RAW_COLUMNS
from tillhouse.sources.tables import from_records
from tillhouse.sources.text_folder import MAX_BATCH_FILES, Listing, TextFolder

EXTENSION = ".csv"

_EXPECTED_COLUMNS_SQL = f"array({', '.join(map(literal, RAW_COLUMNS))})"


class DropFolder(TextFolder):
    """A folder of drop files. Includes exactly the files ending in `.csv` (case-sensitive)."""

    def takes(self, name: str) -> bool:
        return name.endswith(EXTENSION)

    def check_headers(self) -> DataFrame:
        """Validate each drop file's header and report its missing and extra columns."""
        checks = (batch.header_checks() for batch in build_drop_batches(self.listing()))
        return union_all(checks).drop("error")

    def read(self) -> DataFrame:
        """Read the raw rows of every drop file with a valid header."""
        return union_all(batch.rows() for batch in build_drop_batches(self.listing()))


class DropBatch:
    """A batch of drop files. The constructor materializes their headers in `scratch_folder`."""

    def __init__(
        self, listing: Listing, names: Sequence[str], scratch_folder: str | None = None
    ):
        if len(names) > MAX_BATCH_FILES:
            raise ValueError(
                f"A batch holds at most {MAX_BATCH_FILES} files, not {len(names)}"
            )
        self._listing = listing
        self._names = names
        first_lines = scratch.materialize(listing.first_lines(names), scratch_folder)
        self._headers = with_header_names(first_lines)

    def header_checks(self) -> DataFrame:
        """Return `(file_name, is_valid, missing_columns, extra_columns, error)` for each file.

        Column names are sorted and pipe-delimited. Missing columns invalidate a file; extra ones
        do not. Empty and unreadable files report all columns as missing, and `error` gives the
        cause of a read failure.
        """
        records = [{"file_name": name} for name in self._names]
        files = from_records(
            self._listing.folder.spark, records, {"file_name": "string"}
        )
        header_names = "coalesce(names, array())"
        missing = f"array_except({_EXPECTED_COLUMNS_SQL}, {header_names})"
        extra = (
            f"array_except(array_remove({header_names}, ''), {_EXPECTED_COLUMNS_SQL})"
        )
        return files.join(self._headers, "file_name", "left").select(
            "file_name",
            *aliased_columns(
                is_valid=f"size({missing}) = 0",
                missing_columns=f"array_join(sort_array({missing}), '|')",
                extra_columns=f"array_join(sort_array({extra}), '|')",
            ),
            "error",
        )

    def rows_and_headers(self) -> DataFrame:
        """Return the raw rows, including header rows, of the files with a valid header.

        Uses a single scan with no shuffle and opens no other files.
        """
        return parse_fields(self._lines_with_places())

    def rows(self) -> DataFrame:
        """Return the raw rows without headers. A header repeated within a file is kept as data."""
        lines = self._lines_with_places()
        header_candidates = parse_fields(
            lines.filter(f"contains(line, {literal(RAW_COLUMNS[0])})")
        )
        header_counts = (
            mark_headers(header_candidates)
            .filter("is_header")
            .groupBy("source_file")
            .count()
        )
        repeats = header_counts.selectExpr(
            "source_file", "explode(array_repeat(0, int(count) - 1))"
        )
        repeated_headers = repeats.selectExpr("source_file", *map(literal, RAW_COLUMNS))
        data_rows = mark_headers(parse_fields(lines)).filter("NOT is_header")
        return data_rows.drop("is_header").union(repeated_headers)

    def _lines_with_places(self) -> DataFrame:
        columns = {"file_name": "string", "places": "array<int>"}
        layouts = get_valid_layouts(self._headers).select(*columns).collect()
        lines = self._listing.lines([name for name, _ in layouts]).select(
            "file_name", "line"
        )
        layouts_df = from_records(lines.sparkSession, layouts, columns)
        return lines.join(F.broadcast(layouts_df), "file_name")


def build_drop_batches(
    listing: Listing, names: Sequence[str] | None = None
) -> list[DropBatch]:
    """Split the named files (default: all) into batches. Always returns at least one batch."""
    groups = batched(listing.names() if names is None else names, MAX_BATCH_FILES)
    return [DropBatch(listing, group) for group in list(groups) or [()]]


def with_header_names(first_lines: DataFrame) -> DataFrame:
    """Add `names`, the column names parsed from `line`, or null if the quoting is malformed."""
    names_expr = f"CASE WHEN {is_well_quoted('line')} THEN {split_fields('line')} END"
    return with_pushdown_barrier(first_lines, names=names_expr)


def get_valid_layouts(headers: DataFrame) -> DataFrame:
    """Keep headers that contain every raw column and add `places`, the first index of each."""
    indexes_expr = f"transform({_EXPECTED_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1)"
    return headers.select("*", *aliased_columns(places=indexes_expr)).filter(
        "array_min(places) >= 0"
    )


def parse_fields(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse lines into `source_file` and untrimmed raw columns, using the indexes in `places`.

    Blank lines are skipped. Empty and missing fields become null; extra fields are dropped.
    """
    column_exprs = (
        f"if(fields[{index}] = '', NULL, fields[{index}]) AS {name}"
        for index, name in enumerate(RAW_COLUMNS)
    )
    split_df = with_pushdown_barrier(
        lines.filter(f"NOT {is_blank('line')}"), as_sent=split_fields("line")
    )
    mapped_df = with_pushdown_barrier(
        split_df, fields="transform(places, place -> get(as_sent, place))"
    )
    return mapped_df.selectExpr(
        *passthrough_columns, "file_name AS source_file", *column_exprs
    )


def mark_headers(df: DataFrame) -> DataFrame:
    """Add `is_header`, which is true when every raw column's value equals its name.

    Filtering on the columns directly would make the optimizer infer a constraint for every subset
    of them that a later step renames.
    """
    return with_pushdown_barrier(
        df, is_header=" AND ".join(f"{n} <=> '{n}'" for n in RAW_COLUMNS)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
