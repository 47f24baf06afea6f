"""Bulk-load the clean CSV output of an earlier transform, as the second stage of ingest."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sql import is_in, literal
from tillhouse.ingest.job import IngestRun, start_run, find_unloaded_files
from tillhouse.ingest.staged import validate_lines
from tillhouse.ingest.transform import (
    CleanedFiles,
    FileReport,
    process_in_batches,
    read_latest_reports,
)
from tillhouse.schemas import FACT_COLUMNS, SUCCESS
from tillhouse.sources.clean_csv import read_clean_lines
from tillhouse.warehouse.store import Warehouse, utc_now


def load_output(output_dir: str, warehouse: Warehouse) -> IngestRun:
    """Load and log the `transform_folder` output for each drop file not yet in the fact table.

    Lines are validated with the rules for staged files; invalid lines are skipped and counted.
    Files are identified by source file name rather than part file name, so reruns and restarts
    do not create duplicate rows. `loaded_at` is set to the time of this load.
    """
    reports = read_latest_reports(warehouse.spark, output_dir)
    run = start_run(
        warehouse, [name for (name,) in reports.select("source_file").collect()]
    )
    read_batch = partial(_read_output, reports, output_dir)
    for batch in process_in_batches(
        warehouse.spark, find_unloaded_files(run), read_batch, output_dir
    ):
        run.load(batch)
    return run


def _read_output(
    reports: DataFrame, output_dir: str, names: Sequence[str], folder: str
) -> CleanedFiles:
    report_rows = reports.filter(is_in("source_file", names)).collect()
    file_reports = [FileReport(**row.asDict()) for row in sorted(report_rows)]
    successful_files = [r.source_file for r in file_reports if r.status == SUCCESS]
    lines = validate_lines(
        read_clean_lines(reports.sparkSession, output_dir, successful_files)
    )

    loaded_at = utc_now()
    valid_rows = lines.filter("error_kind IS NULL AND source_file = file").select(
        *FACT_COLUMNS
    )
    sales = scratch.materialize(
        valid_rows.withColumn("loaded_at", F.expr(literal(loaded_at))), folder
    )
    row_counts = dict(sales.groupBy("source_file").count().collect())
    updated_reports = [
        replace(r, rows_loadable=row_counts.get(r.source_file, 0)) for r in file_reports
    ]
    return CleanedFiles(updated_reports, loaded_at, sales)
