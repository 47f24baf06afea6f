"""Run health metrics over sliding windows, updated incrementally from the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import percent
from tillhouse.functions.sql import aliased_columns
from tillhouse.monitoring.runs import SUCCEEDED
from tillhouse.sources.tables import PeriodTable
from tillhouse.streaming.base import start_stream

_COLUMNS = {
    "window_start": "date",
    "runs": "bigint",
    "failed_runs": "bigint",
    "success_rate_pct": "double",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
}


def run_health_table(spark: SparkSession, data_dir: str) -> PeriodTable:
    """Return the table maintained by `track_run_health`."""
    return PeriodTable(
        spark, data_dir, "run_health", _COLUMNS, "string(year(window_start))"
    )


def track_run_health(
    log: DataFrame,
    table: PeriodTable,
    checkpoint: str,
    every: str | None = None,
    days: int = 7,
) -> StreamingQuery:
    """Maintain run, failure and row counts over `days`-day windows that slide daily at midnight."""
    windows = log.groupBy(F.window("run_timestamp", f"{days:d} days", "1 day")).agg(
        *aliased_columns(
            runs="count(*)",
            failed_runs=f"count(*) - count_if({SUCCEEDED})",
            success_rate_pct=percent(f"count_if({SUCCEEDED})", "count(*)"),
            rows_loaded="sum(rows_clean)",
            rows_rejected="sum(rows_rejected)",
        )
    )
    health = windows.withColumn("window_start", F.expr("date(window.start)")).drop(
        "window"
    )
    return start_stream(
        health, lambda batch: table.upsert(batch, ["window_start"]), checkpoint, every
    )
