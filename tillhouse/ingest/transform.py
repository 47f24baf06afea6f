"""Transform drop files into clean CSV output, with a report for each file."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.cleaning import chain, quality
from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.ingest.isolation import format_error, isolate_failures
from tillhouse.ingest.staged import WITHIN_TEXT_LIMITS
from tillhouse.schemas import ERROR_MESSAGE_LIMIT, FACT_COLUMNS, FAILED, SUCCESS, to_ddl
from tillhouse.sources import filesystem
from tillhouse.sources.clean_csv import write_clean_csv
from tillhouse.sources.drop_folder import DropBatch, DropFolder, mark_headers
from tillhouse.sources.tables import from_records
from tillhouse.sources.text_folder import MAX_BATCH_FILES, Listing
from tillhouse.warehouse.store import utc_now

logger = logging.getLogger(__name__)

BAD_HEADER_MESSAGE = "The header lacks these columns: "

_REPORTS_PATH = "_transform/reports"


@dataclass(frozen=True)
class FileReport:
    """Processing result for one file. A failed file has an error message and zero counts."""

    source_file: str
    status: str = SUCCESS
    error_message: str = ""
    rows_raw: int = 0
    rows_clean: int = 0
    rows_rejected: int = 0
    duplicates_removed: int = 0
    bad_dates_dropped: int = 0
    corrupt_prices_dropped: int = 0
    rule_violations: int = 0
    rows_loadable: int = 0


REPORT_COLUMNS = {
    field.name: "bigint" if field.type is int else "string"
    for field in fields(FileReport)
}
_STORED_REPORT_COLUMNS = REPORT_COLUMNS | {"made_at": "timestamp_ntz"}


@dataclass(frozen=True)
class CleanedFiles:
    """A batch of cleaned files. `sales` is None if the files could not be read."""

    reports: list[FileReport]
    loaded_at: datetime
    sales: DataFrame | None = None


def transform_folder(drop_folder: DropFolder, output_dir: str) -> DataFrame:
    """Clean every drop file into `output_dir`, overwriting its previous output, without loading.

    Returns one report per file. Reports are saved with the output so a later load can log them.
    """
    spark = drop_folder.spark
    listing = drop_folder.listing()
    started_at = utc_now()
    filesystem.make_folder(spark, f"{output_dir}/{_REPORTS_PATH}")
    for cleaned in clean_files(listing, listing.names(), output_dir):
        records = [
            asdict(report) | {"made_at": cleaned.loaded_at}
            for report in cleaned.reports
        ]
        reports = from_records(spark, records, _STORED_REPORT_COLUMNS).coalesce(1)
        reports.write.mode("append").parquet(f"{output_dir}/{_REPORTS_PATH}")
    return (
        _read_stored_reports(spark, output_dir)
        .filter(f"made_at >= {literal(started_at)}")
        .drop("made_at")
    )


def read_latest_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest report for each drop file transformed into `output_dir`."""
    latest = F.max_by(F.struct(*REPORT_COLUMNS), "made_at").alias("report")
    return (
        _read_stored_reports(spark, output_dir)
        .groupBy("source_file")
        .agg(latest)
        .select("report.*")
    )


def clean_files(
    listing: Listing, names: Sequence[str], output_dir: str
) -> Iterator[CleanedFiles]:
    """Clean the named files in batches and write their output."""
    drop_folder = listing.folder
    process_batch = partial(_clean_batch, listing, output_dir)
    return process_in_batches(
        drop_folder.spark, names, process_batch, drop_folder.path, output_dir
    )


def process_in_batches(
    spark: SparkSession,
    names: Sequence[str],
    process_batch: Callable[[Sequence[str], str], CleanedFiles],
    source_dir: str,
    *target_dirs: str,
) -> Iterator[CleanedFiles]:
    """Call `process_batch` with each batch and a scratch folder, isolating failures per file.

    A batch's `sales` is valid only until the next batch is requested. If `source_dir` is missing
    or any of `target_dirs` is not writable, the error is raised and the files stay pending.
    """

    def check_storage(folder: str) -> None:
        filesystem.require_exists(spark, source_dir)
        for target_dir in (folder, *target_dirs):
            filesystem.require_writable(spark, target_dir)

    for batch in batched(names, MAX_BATCH_FILES):
        with scratch.temporary_folder(spark) as folder:
            process, check = partial(process_batch, folder=folder), partial(
                check_storage, folder
            )
            for sub_batch, result in isolate_failures(batch, process, check):
                if isinstance(result, Exception):
                    yield CleanedFiles(
                        [FileReport(*sub_batch, FAILED, format_error(result))],
                        utc_now(),
                    )
                else:
                    yield result


def screened_rows(batch: DropBatch) -> DataFrame:
    """Deduplicate and validate raw rows in a single scan, adding `copies` and `reject_reason`."""
    deduplicated = mark_headers(chain.deduplicate(batch.rows_and_headers()))
    without_headers = deduplicated.withColumn(
        "copies", F.expr("copies - int(is_header)")
    )
    return chain.validate_rows(without_headers.filter("copies > 0"))


def _read_stored_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(_STORED_REPORT_COLUMNS)).parquet(
        f"{output_dir}/{_REPORTS_PATH}"
    )


def _clean_batch(
    listing: Listing, output_dir: str, names: Sequence[str], folder: str
) -> CleanedFiles:
    loaded_at = utc_now()
    batch = DropBatch(listing, names, folder)
    # Materialize the parsed rows once for reuse by the report, the CSV output and the load.
    rows = scratch.materialize(
        chain.cast_to_fact_schema(screened_rows(batch), "copies", "reject_reason"),
        folder,
    )

    counts = rows.groupBy("source_file").agg(
        *quality.report_count_aggregates(),
        *aliased_columns(
            rows_loadable=f"count_if(reject_reason IS NULL AND {WITHIN_TEXT_LIMITS})"
        ),
    )
    headers = batch.header_checks().selectExpr(
        "file_name AS source_file",
        f"left(error, {ERROR_MESSAGE_LIMIT}) AS error",
        "missing_columns",
        f"left(extra_columns, {ERROR_MESSAGE_LIMIT}) AS extra_columns",
    )
    reports = [
        _to_file_report(row)
        for row in headers.join(counts, "source_file", "left").collect()
    ]
    reports.sort(key=lambda report: report.source_file)

    valid_rows = rows.filter("reject_reason IS NULL").withColumn(
        "loaded_at", F.expr(literal(loaded_at))
    )
    sales = valid_rows.selectExpr(*FACT_COLUMNS)
    row_counts = {
        report.source_file: report.rows_clean
        for report in reports
        if report.status == SUCCESS
    }
    write_clean_csv(sales, output_dir, row_counts)
    return CleanedFiles(reports, loaded_at, sales)


def _to_file_report(row: Row) -> FileReport:
    if row.error:
        return FileReport(row.source_file, FAILED, row.error)
    if row.missing_columns:
        missing = row.missing_columns.replace("|", ", ")
        return FileReport(row.source_file, FAILED, BAD_HEADER_MESSAGE + missing)
    if row.extra_columns:
        logger.warning(
            "Ignoring extra columns of %s: %s", row.source_file, row.extra_columns
        )
    count_fields = [field.name for field in fields(FileReport) if field.type is int]
    return FileReport(
        row.source_file, **{name: row[name] or 0 for name in count_fields}
    )
