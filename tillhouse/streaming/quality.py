"""Per-file data quality counts, updated incrementally from a stream of raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning.chain import validate_rows
from tillhouse.cleaning.quality import REJECT_COUNTS, REPORT_COUNTS, ROW_FINGERPRINT
from tillhouse.functions.file_names import file_month_label
from tillhouse.functions.sql import aliased_columns
from tillhouse.sources.tables import PeriodTable
from tillhouse.streaming.base import ROCKSDB_STATE_CONF, start_stream


def quality_table(spark: SparkSession, data_dir: str) -> PeriodTable:
    """Return the table maintained by `track_quality`."""
    columns = {"source_file": "string", **dict.fromkeys(REPORT_COUNTS, "bigint")}
    return PeriodTable(
        spark, data_dir, "quality_report", columns, file_month_label("source_file")
    )


def track_quality(
    raw: DataFrame, table: PeriodTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the quality report for a stream of raw rows, detecting duplicates across batches.

    Rows are tracked in state by fingerprint. This uses an aggregation instead of `dropDuplicates`
    because partial aggregation collapses large numbers of duplicates before the shuffle.
    """
    # Count each row under its own digest, and again under a null digest for the file total.
    keyed = validate_rows(raw).selectExpr(
        "source_file",
        "current_timestamp() AS batch_time",
        f"stack(2, {ROW_FINGERPRINT}, reject_reason, NULL, NULL) AS (digest, reject_reason)",
    )
    digest_counts = keyed.groupBy("source_file", "digest", "reject_reason").agg(
        *aliased_columns(seen="count(*)", is_new="min(batch_time) = max(batch_time)")
    )
    return start_stream(
        digest_counts,
        lambda batch: merge_batch_counts(table, batch),
        checkpoint,
        every,
        ROCKSDB_STATE_CONF,
    )


def merge_batch_counts(table: PeriodTable, digest_counts: DataFrame) -> None:
    """Merge the counts of rows first seen in a micro-batch into the stored report.

    Idempotent: a file's row total only increases, so a batch whose total is already stored has
    been applied.
    """
    new_row_condition_prefix = "is_new AND digest IS NOT NULL AND reject_reason"
    increments = {
        "rows_clean": f"count_if({new_row_condition_prefix} IS NULL)",
        **{
            name: f"count_if({new_row_condition_prefix} = '{reason}')"
            for name, reason in REJECT_COUNTS.items()
        },
    }
    batch_counts = digest_counts.groupBy("source_file").agg(
        *aliased_columns(rows_raw="max(seen)", **increments)
    )
    periods = table.periods_of(batch_counts)
    is_unapplied = "arrived.rows_raw > coalesce(stored.rows_raw, 0)"
    count_exprs = {
        name: f"coalesce(stored.{name}, 0) + if({is_unapplied}, arrived.{name}, 0)"
        for name in increments
    }
    count_exprs["rows_raw"] = "greatest(stored.rows_raw, arrived.rows_raw)"
    report = (
        table.read(periods)
        .alias("stored")
        .join(batch_counts.alias("arrived"), "source_file", "full")
        .select("source_file", *aliased_columns(**count_exprs))
        .select(
            "*",
            *aliased_columns(
                rows_rejected="rows_raw - rows_clean",
                duplicates_removed=" - ".join(["rows_raw", *increments]),
            ),
        )
    )
    table.replace_periods(report)
