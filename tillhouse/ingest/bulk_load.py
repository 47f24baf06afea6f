"""Bulk-load staged CSV files whose columns map to the fact table by position.

Lines that do not match the table schema are skipped and counted; the rest of the file is loaded.
"""

from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Row

from tillhouse import scratch
from tillhouse.functions.csv_fields import is_blank
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.ingest.journal import Journal
from tillhouse.ingest.staged import validate_lines, matches_fast_path
from tillhouse.ingest.transform import FileReport
from tillhouse.operators.joins import Lookup
from tillhouse.schemas import LOAD_FAILED
from tillhouse.session import run_concurrently
from tillhouse.sources.text_folder import MAX_BATCH_FILES, TextFolder, with_line_numbers
from tillhouse.warehouse.store import Warehouse, utc_now

_COUNTS_TABLE = "staged_loads"
_COUNT_COLUMNS = {
    "file_name": "string",
    "load_status": "string",
    "rows_parsed": "bigint",
    "rows_loaded": "bigint",
    "rows_error": "bigint",
    "first_error_line": "bigint",
}
_ERRORS_TABLE = "staged_errors"
_ERROR_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "error_kind": "string",
    "column_name": "string",
    "bad_value": "string",
    "line": "string",
}
_TIMESTAMP_COLUMN = {"attempted_at": "timestamp_ntz"}


@dataclass(frozen=True)
class StagedLoadResult:
    """The result of a bulk load.

    `counts` holds each file's status, its parsed, loaded and error counts, and first error line.
    `errors` holds each skipped line with its first error: `malformed`, `too_long` or `bad_value`.
    """

    counts: DataFrame
    errors: DataFrame


def load_staged(stage: TextFolder, warehouse: Warehouse) -> StagedLoadResult:
    """Append valid lines from staged files to the fact table, leaving the files in place.

    Results are recorded in `staged_loads`, `staged_errors` and the run log. File names that have
    already had rows loaded are skipped. Rows stay uncommitted until their files are recorded, so
    the next load can recover from an interruption at any point without duplicating rows.
    """
    warehouse.create_table(_COUNTS_TABLE, _COUNT_COLUMNS | _TIMESTAMP_COLUMN)
    warehouse.create_table(_ERRORS_TABLE, _ERROR_COLUMNS | _TIMESTAMP_COLUMN)
    history_df = warehouse.table(_COUNTS_TABLE)
    if last_attempted_at := history_df.selectExpr("max(attempted_at)").first()[0]:
        _commit_batch(warehouse, last_attempted_at)

    started_at = literal(utc_now())
    listing = stage.listing()
    pending_df = listing.files().join(
        history_df.filter("rows_loaded > 0"), "file_name", "anti"
    )
    for batch in batched(pending_df.select("file_name").collect(), MAX_BATCH_FILES):
        with scratch.temporary_folder(stage.spark) as temp_dir:
            lines_df = listing.lines([name for (name,) in batch])
            validated_df = scratch.materialize(validate_lines(lines_df), temp_dir)
            _commit_batch(
                warehouse, _prepare_batch(warehouse, with_line_numbers(validated_df))
            )

    def read_results(table: str) -> DataFrame:
        return (
            warehouse.table(table)
            .filter(f"attempted_at >= {started_at}")
            .drop(*_TIMESTAMP_COLUMN)
        )

    return StagedLoadResult(read_results(_COUNTS_TABLE), read_results(_ERRORS_TABLE))


def preview_load(lines_df: DataFrame) -> StagedLoadResult:
    """Dry-run a bulk load of `(file_name, line_no, line)` rows.

    A single fast-path regex accepts lines in the common format. Only the remaining lines are
    split and parsed field by field.
    """
    is_nonblank = f"NOT {is_blank('line')}"
    file_stats_df = lines_df.groupBy("file_name").agg(
        *aliased_columns(
            header_no="min(line_no)",
            rows_parsed=f"count_if({is_nonblank}) - min_by(int({is_nonblank}), line_no)",
        )
    )
    file_lookup = Lookup(file_stats_df, ["file_name"], weight="rows_parsed")
    slow_path_df = lines_df.filter(f"{is_nonblank} AND NOT {matches_fast_path('line')}")
    invalid_df = (
        validate_lines(slow_path_df)
        .filter("error_kind IS NOT NULL")
        .select(*_ERROR_COLUMNS)
    )
    errors_df = (
        file_lookup.join(invalid_df)
        .filter("line_no > header_no")
        .select(*_ERROR_COLUMNS)
    )
    error_counts_df = errors_df.groupBy("file_name").agg(
        *aliased_columns(rows_error="count(*)", first_error_line="min(line_no)")
    )
    counts_df = file_lookup.table.join(error_counts_df, "file_name", "left").fillna(
        0, ["rows_error"]
    )
    return StagedLoadResult(_with_status(counts_df), errors_df)


def _prepare_batch(warehouse: Warehouse, lines_df: DataFrame) -> datetime:
    """Write valid lines as uncommitted rows, record the results, and return the batch timestamp."""
    attempted_at = utc_now()
    is_data = "line_no > 1 AND NOT is_blank"
    is_error = f"{is_data} AND error_kind IS NOT NULL"
    counts_df = lines_df.groupBy("file_name").agg(
        *aliased_columns(
            rows_parsed=f"count_if({is_data})",
            rows_error=f"count_if({is_error})",
            first_error_line=f"min(line_no) FILTER (WHERE {is_error})",
        )
    )

    def append_results(table: str, df: DataFrame) -> None:
        df.selectExpr("*", literal(attempted_at)).write.insertInto(
            warehouse.sql_name(table)
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.hold_facts(
            lines_df.filter(f"{is_data} AND error_kind IS NULL"),
            _batch_label(attempted_at),
        ),
        lambda: append_results(
            _ERRORS_TABLE, lines_df.filter(is_error).select(*_ERROR_COLUMNS)
        ),
    )
    # Write a single file so the batch's counts become visible atomically.
    append_results(_COUNTS_TABLE, _with_status(counts_df).coalesce(1))
    return attempted_at


def _commit_batch(warehouse: Warehouse, attempted_at: datetime) -> None:
    """Publish a prepared batch's rows and log its files. This operation is idempotent."""
    warehouse.release_facts(_batch_label(attempted_at))
    batch_df = warehouse.table(_COUNTS_TABLE).filter(
        f"attempted_at = {literal(attempted_at)}"
    )
    log_df = warehouse.run_log().filter(f"run_timestamp = {literal(attempted_at)}")
    if unlogged_files := batch_df.join(
        log_df, batch_df.file_name == log_df.source_file, "anti"
    ).collect():
        journal = Journal(warehouse)
        reports = [*map(_to_file_report, sorted(unlogged_files))]
        numbered_reports = enumerate(reports, journal.last_log_id + 1)
        journal.log(
            reports,
            {report.source_file: log_id for log_id, report in numbered_reports},
            attempted_at,
        )


def _to_file_report(file: Row) -> FileReport:
    if file.load_status == LOAD_FAILED:
        return FileReport(file.file_name, LOAD_FAILED, "No line fits the fact table")
    return FileReport(
        file.file_name,
        rows_raw=file.rows_parsed,
        rows_clean=file.rows_loaded,
        rows_rejected=file.rows_error,
    )


def _batch_label(attempted_at: datetime) -> str:
    return f"{attempted_at:%Y%m%d-%H%M%S-%f}"


def _with_status(counts_df: DataFrame) -> DataFrame:
    status = """
        CASE rows_error WHEN 0 THEN 'LOADED'
                        WHEN rows_parsed THEN 'LOAD_FAILED'
                        ELSE 'PARTIALLY_LOADED'
        END"""
    derived_columns = aliased_columns(
        load_status=status, rows_loaded="rows_parsed - rows_error"
    )
    return counts_df.select("*", *derived_columns).select(*_COUNT_COLUMNS)
