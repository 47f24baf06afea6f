"""Ingest job: discover, validate, clean, load and log new drop files.

Files are processed together in one Spark plan per batch, so the job count does not grow with
the file count and very large files are distributed across the cluster.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.sql import is_in, aliased_columns
from tillhouse.ingest import backlog
from tillhouse.ingest.isolation import format_error, isolate_failures
from tillhouse.ingest.journal import Journal
from tillhouse.ingest.staged import get_loadable_rows
from tillhouse.ingest.transform import CleanedFiles, FileReport, clean_files
from tillhouse.schemas import LOAD_FAILED, SKIPPED, SUCCESS
from tillhouse.sources import filesystem
from tillhouse.sources.drop_folder import DropFolder
from tillhouse.sources.tables import from_records
from tillhouse.sources.text_folder import MAX_BATCH_FILES
from tillhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


@dataclass
class IngestRun:
    """Metrics and stored results of an ingest run. Query them before the next run starts."""

    journal: Journal = field(repr=False)
    names: Sequence[str] = field(repr=False)
    first_log_id: int = field(repr=False)
    load_times: list[datetime] = field(default_factory=list, repr=False)
    processed: int = 0
    failed: int = 0
    rows_loaded: int = 0
    rows_skipped: int = 0

    @property
    def warehouse(self) -> Warehouse:
        """The target warehouse."""
        return self.journal.warehouse

    @property
    def skipped(self) -> int:
        """The number of files skipped by this run."""
        return len(self.names) - self.processed - self.failed

    @property
    def loaded_here(self) -> str:
        """A SQL predicate matching the fact rows loaded by this run."""
        return is_in("loaded_at", self.load_times)

    def load(self, batch: CleanedFiles, replace: bool = False) -> None:
        """Write and log a batch of cleaned files, appending to or replacing their existing rows."""
        log_ids = self.journal.announce(batch)
        reports = _write_cleaned_files(self.warehouse, batch, replace)
        self.journal.log(reports, log_ids)
        self.load_times.append(batch.loaded_at)
        for report in reports:
            name = report.source_file
            skipped_count = report.rows_clean - report.rows_loadable
            if report.status != SUCCESS:
                logger.warning("%s %s: %s", report.status, name, report.error_message)
            if skipped_count:
                logger.warning(
                    "Skipped %d rows of %s that do not fit the table",
                    skipped_count,
                    name,
                )
            self.processed += report.status == SUCCESS
            self.failed += report.status != SUCCESS
            self.rows_loaded += report.rows_loadable
            self.rows_skipped += skipped_count

    def listed(self) -> DataFrame:
        """Return one `source_file` row for each file listed for this run."""
        records = [{"source_file": name} for name in self.names]
        return from_records(self.warehouse.spark, records, {"source_file": "string"})

    def summary(self) -> dict[str, int]:
        """Return this run's file and row counts, plus the total fact table and run log rows."""
        return {
            "processed": self.processed,
            "skipped": self.skipped,
            "failed": self.failed,
            "rows_loaded": self.rows_loaded,
            "rows_skipped": self.rows_skipped,
            "fact_rows": self.warehouse.fact().count(),
            "log_rows": self.warehouse.run_log().count(),
        }

    def log_rows(self) -> DataFrame:
        """Return the log rows added by this run, including any from recovering an earlier run."""
        return self.warehouse.run_log().filter(f"log_id >= {self.first_log_id}")

    def files(self) -> DataFrame:
        """Return each file's status and counts for this run, with its fact table and log totals."""
        count_columns = [
            "rows_raw",
            "rows_clean",
            "rows_rejected",
            "rows_loaded",
            "rows_skipped",
        ]
        journal_df = self.journal.entries().select("log_id", "rows_loadable")
        log_df = (
            self.log_rows()
            .join(journal_df, "log_id")
            .withColumn(
                "rows_loaded", F.expr(f"if(status = '{SUCCESS}', rows_loadable, 0)")
            )
            .withColumn("rows_skipped", F.expr("rows_clean - rows_loaded"))
        )
        fact_totals_df = (
            self.warehouse.fact_around(self.names)
            .groupBy("source_file")
            .agg(
                *aliased_columns(
                    fact_rows="count(*)", fact_revenue=total("net_revenue")
                )
            )
        )
        attempts_df = (
            self.warehouse.run_log()
            .groupBy("source_file")
            .agg(*aliased_columns(log_rows="count(*)"))
        )
        return (
            self.listed()
            .join(
                log_df.select("source_file", "status", *count_columns),
                "source_file",
                "left",
            )
            .join(fact_totals_df, "source_file", "left")
            .join(attempts_df, "source_file", "left")
            .fillna(
                {
                    "status": SKIPPED,
                    **dict.fromkeys([*count_columns, "fact_rows", "log_rows"], 0),
                }
            )
        )

    def stored_months(self) -> DataFrame:
        """Aggregate all fact rows by file and month, flagging this run's loads as `reloaded`."""
        by_file_month = self.warehouse.fact().groupBy("source_file", "yearmonth")
        return by_file_month.agg(
            *aliased_columns(
                fact_rows="count(*)",
                total_units="sum(units_sold)",
                total_revenue=total("net_revenue"),
                reloaded=f"count_if({self.loaded_here}) > 0",
            )
        )


def run_ingest(
    drop: DropFolder,
    output_dir: str,
    warehouse: Warehouse,
    force: bool = False,
    only: str = "*",
    files_per_batch: int = MAX_BATCH_FILES,
    resent: bool = False,
) -> IngestRun:
    """Load and log the drop files that have no rows in the fact table yet.

    With `force`, every file is reloaded, replacing its existing rows. With `resent`, only files
    modified since their last load are reloaded. Reruns never duplicate rows, a failed file does
    not block the others, and any interrupted run is recovered first. Cleaned CSV output is written
    to `output_dir`. `only` is a glob pattern that filters file names, such as `2024_11_*`.
    """
    listing = drop.listing(only)
    run = start_run(warehouse, listing.names())
    if resent:
        modified_df = backlog.find_resent_files(
            listing.files(), warehouse.fact_around(run.names)
        )
        file_names = [name for (name,) in modified_df.select("file_name").collect()]
    else:
        file_names = run.names if force else find_unloaded_files(run)
    for batch in _partition_aligned_batches(
        warehouse.partition_per_file(file_names), files_per_batch
    ):
        for cleaned_files in clean_files(listing, batch, output_dir):
            run.load(cleaned_files, replace=force or resent)
    logger.info("Finished: %s", run)
    return run


def start_run(warehouse: Warehouse, file_names: Sequence[str]) -> IngestRun:
    """Recover any interrupted run, then start a new run for the given files."""
    journal = Journal(warehouse)
    recovered_ids = journal.recover()
    return IngestRun(
        journal, file_names, min([journal.last_log_id + 1, *recovered_ids.values()])
    )


def find_unloaded_files(run: IngestRun) -> list[str]:
    """Return the run's files that have no rows in the fact table, using a single anti join."""
    loaded_df = run.warehouse.fact_around(run.names).select("source_file").distinct()
    return sorted(
        name
        for (name,) in run.listed().join(loaded_df, "source_file", "anti").collect()
    )


def _partition_aligned_batches(
    partition_by_file: Mapping[str, str], batch_size: int
) -> Iterator[list[str]]:
    """Yield batches of about `batch_size` files, keeping each partition whole to write it once."""
    batch = []
    for _, group in groupby(
        sorted(partition_by_file, key=partition_by_file.get), partition_by_file.get
    ):
        file_names = sorted(group)
        if batch and len(batch) + len(file_names) > batch_size:
            yield batch
            batch = []
        batch += file_names
    if batch:
        yield batch


def _write_cleaned_files(
    warehouse: Warehouse, batch: CleanedFiles, replace: bool
) -> list[FileReport]:
    """Write cleaned rows and return the file reports, updated with any write failures."""
    reports = {report.source_file: report for report in batch.reports}
    valid_files = [name for name, report in reports.items() if report.status == SUCCESS]

    def write_files(file_names: Sequence[str]) -> None:
        loadable_df = get_loadable_rows(batch.sales)
        if len(file_names) < len(valid_files):
            # This is a retry, so roll back any rows left by the failed write.
            warehouse.undo_load(file_names, batch.loaded_at)
            loadable_df = loadable_df.filter(is_in("source_file", file_names))
        if replace:
            warehouse.replace_files(file_names, loadable_df)
        else:
            warehouse.append_facts(loadable_df)

    check_storage = partial(
        filesystem.require_writable, warehouse.spark, warehouse.root
    )
    for file_names, result in isolate_failures(valid_files, write_files, check_storage):
        if isinstance(result, Exception):
            # If the rollback also fails, the run aborts and leaves its journal entries to recover.
            warehouse.undo_load(file_names, batch.loaded_at)
            reports |= {
                name: FileReport(name, LOAD_FAILED, format_error(result))
                for name in file_names
            }
    return list(reports.values())
