"""Ingest drop files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sql import is_in
from tillhouse.ingest.job import IngestRun, find_unloaded_files
from tillhouse.ingest.journal import Journal
from tillhouse.ingest.transform import clean_files
from tillhouse.sources import filesystem
from tillhouse.sources.drop_folder import EXTENSION, DropFolder
from tillhouse.sources.text_folder import MAX_BATCH_FILES, SCAN_OPTIONS
from tillhouse.streaming.base import UNLIMITED_FILE_AGE_OPTIONS, start_foreach_batch
from tillhouse.warehouse.store import Warehouse, utc_now

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_drop_folder(
    drop_folder: DropFolder,
    output_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int = MAX_BATCH_FILES,
) -> StreamingQuery:
    """Validate, clean, load and log each file once, using the same logic as a batch run.

    Files that fail to read or load are retried in every later micro-batch and on each startup.
    Files must arrive atomically, for example by rename. The stream contains only file names; the
    batch code reads their content in splits, so there is no file size limit.
    """
    origin_prefix = f"stream {filesystem.qualify_path(drop_folder.spark, checkpoint)}, "

    def ingest(step: str, arrival_condition: str) -> None:
        journal = Journal(warehouse, origin=origin_prefix + step)
        journal.recover()
        listing = drop_folder.listing()
        is_pending = (
            f"{arrival_condition} OR {is_in('file_name', listing.beyond_scans)}"
        )
        files = listing.files().join(
            journal.attempts(origin_prefix), "file_name", "left"
        )
        pending = (
            files.filter(f"coalesce(NOT is_settled, {is_pending})")
            .select("file_name")
            .collect()
        )
        run = IngestRun(journal, [name for (name,) in pending], journal.last_log_id + 1)
        for cleaned in clean_files(listing, find_unloaded_files(run), output_dir):
            run.load(cleaned)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_in_batch = is_in("file_name", (name for (name,) in batch.collect()))
        # An empty file triggers a micro-batch but produces no row.
        ingest(f"batch {batch_id}", f"{is_in_batch} OR size_bytes = 0")

    ingest(f"start at {utc_now()}", "false")
    file_stream = (
        drop_folder.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            **UNLIMITED_FILE_AGE_OPTIONS,
            maxFilesPerTrigger=files_per_batch,
            pathGlobFilter=f"*{EXTENSION}",
        )
        .load(drop_folder.path, **SCAN_OPTIONS)
    )
    file_names = drop_folder.with_file_names(file_stream).select("file_name")
    return start_foreach_batch(file_names, process_batch, checkpoint, every)
