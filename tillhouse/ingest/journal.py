"""Write-ahead journal for loads, so that the next run can recover an interrupted one.

Storing a file's rows and logging the file are separate writes, and a run can fail between or
during them. The `load_journal` table records each file's report, its reserved log id and the load
timestamp of its rows. It also serves as the permanent data quality report for every attempt.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.ingest.transform import (
    BAD_HEADER_MESSAGE,
    REPORT_COLUMNS,
    CleanedFiles,
    FileReport,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.schemas import LOG_COLUMNS, SUCCESS
from tillhouse.sources.tables import from_records
from tillhouse.warehouse.store import Warehouse, utc_now

logger = logging.getLogger(__name__)

_TABLE = "load_journal"
_COLUMNS = {
    "log_id": "bigint",
    "origin": "string",
    "loaded_at": "timestamp_ntz",
    **REPORT_COLUMNS,
}


class Journal:
    """A warehouse's load journal, written on behalf of one `origin`: batch runs or one stream."""

    def __init__(self, warehouse: Warehouse, origin: str = "batch"):
        self.warehouse = warehouse
        self._origin = origin
        warehouse.create_table(_TABLE, _COLUMNS)
        logged_ids = warehouse.run_log().selectExpr(
            "log_id AS logged", "NULL AS reserved"
        )
        all_ids = logged_ids.union(self.entries().selectExpr("NULL", "log_id"))
        max_logged_id, max_reserved_id = all_ids.selectExpr(
            "max(logged)", "max(reserved)"
        ).first()
        self._is_settled = max_reserved_id in (None, max_logged_id)
        self.last_log_id: int = max(max_logged_id or 0, max_reserved_id or 0)

    def entries(self) -> DataFrame:
        """Return the journal entries for all origins."""
        return self.warehouse.table(_TABLE)

    def announce(self, cleaned: CleanedFiles) -> dict[str, int]:
        """Record files in the journal before loading, and return the log id reserved for each."""
        batch_fields = {"origin": self._origin, "loaded_at": cleaned.loaded_at}
        entries = [
            {"log_id": log_id, **batch_fields, **asdict(report)}
            for log_id, report in enumerate(cleaned.reports, self.last_log_id + 1)
        ]
        self.last_log_id += len(entries)
        self._one_file(entries, _COLUMNS).write.insertInto(
            self.warehouse.sql_name(_TABLE)
        )
        return {entry["source_file"]: entry["log_id"] for entry in entries}

    def log(
        self,
        reports: Sequence[FileReport],
        log_ids: Mapping[str, int],
        logged_at: datetime | None = None,
    ) -> None:
        """Append files to the run log under their reserved ids, closing their journal entries."""
        run_timestamp = logged_at or utc_now()
        rows = [
            {
                "log_id": log_ids[report.source_file],
                "run_timestamp": run_timestamp,
                **asdict(report),
            }
            for report in reports
        ]
        self.warehouse.append_log(self._one_file(rows, LOG_COLUMNS))

    def attempts(self, origin_prefix: str) -> DataFrame:
        """Return `(file_name, is_settled)` for files logged by origins matching `origin_prefix`.

        A file is settled if a retry cannot change the outcome (it loaded successfully or has an
        invalid header), or if the current origin has already attempted it.
        """
        origin_entries = self.entries().filter(
            f"startswith(origin, {literal(origin_prefix)})"
        )
        logged_entries = origin_entries.select("log_id", "source_file", "origin").join(
            self.warehouse.run_log(), ["log_id", "source_file"]
        )
        is_final = f"status = '{SUCCESS}' OR startswith(error_message, {literal(BAD_HEADER_MESSAGE)})"
        return logged_entries.groupBy(*aliased_columns(file_name="source_file")).agg(
            *aliased_columns(
                is_settled=f"bool_or({is_final} OR origin = {literal(self._origin)})"
            )
        )

    def loaded_rows(self) -> DataFrame:
        """Return the fact rows written by ingest, excluding bulk loads and merges."""
        load_times = self.entries().select("loaded_at").distinct()
        return join_lookup(self.warehouse.fact(), load_times, ["loaded_at"], "semi")

    def recover(self) -> dict[str, int]:
        """Recover the batch that an earlier run left unlogged, and return the log ids used for it.

        Fully loaded files are logged. Partially loaded files are rolled back and become pending
        again, like files with no stored rows.
        """
        entries = self._open_entries()
        if not entries:
            return {}
        loaded_at = entries[0].loaded_at
        log_ids = {entry.source_file: entry.log_id for entry in entries}
        stored_counts = self.warehouse.rows_per_file(log_ids, loaded_at)
        completed = [
            FileReport(**{name: entry[name] for name in REPORT_COLUMNS})
            for entry in entries
            if stored_counts.get(entry.source_file) == entry.rows_loadable
        ]
        partial_files = set(stored_counts) - {
            report.source_file for report in completed
        }
        logger.warning(
            "Resuming a run: %d files to log, %d to undo",
            len(completed),
            len(partial_files),
        )
        self.warehouse.undo_load(partial_files, loaded_at)
        if completed:
            self.log(completed, log_ids)
        return {report.source_file: log_ids[report.source_file] for report in completed}

    def _open_entries(self) -> list[Row]:
        """Return the latest batch's unlogged entries that have loadable rows.

        Each batch is finalized before the next is journaled, so only the latest can be open.
        """
        if self._is_settled:
            return []
        entries = self.entries()
        latest_loaded_at = entries.agg(F.max_by("loaded_at", "log_id")).scalar()
        batch = entries.filter(F.col("loaded_at") == latest_loaded_at).filter(
            "rows_loadable > 0"
        )
        return batch.join(
            self.warehouse.run_log(), ["log_id", "source_file"], "anti"
        ).collect()

    def _one_file(
        self, records: Sequence[Mapping], columns: Mapping[str, str]
    ) -> DataFrame:
        """Build a single-partition DataFrame so that a batch is written atomically as one file."""
        return from_records(self.warehouse.spark, records, columns).coalesce(1)
