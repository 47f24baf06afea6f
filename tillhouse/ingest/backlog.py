"""Inspect the drop folder backlog before ingestion, using its file listing and raw lines."""

from pyspark.sql import DataFrame

from tillhouse import scratch
from tillhouse.functions.csv_fields import is_blank
from tillhouse.functions.sql import aliased_columns
from tillhouse.monitoring.runs import count_attempts_per_file
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.drop_folder import EXTENSION

_IS_DROP_FILE = f"endswith(file_name, '{EXTENSION}')"


def pending_files(
    listing_df: DataFrame, fact_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return the files the next run would process, with queue position and previous attempts.

    Load state comes from the fact table, not the log, so a successful load of no rows is retried.
    """
    loaded_df = fact_df.selectExpr("source_file AS file_name").distinct()
    attempts_df = count_attempts_per_file(log_df).withColumnRenamed(
        "source_file", "file_name"
    )
    pending_df = (
        listing_df.filter(_IS_DROP_FILE)
        .join(loaded_df, "file_name", "anti")
        .join(attempts_df, "file_name", "left")
    )
    return with_row_number(pending_df, ["file_name"], "queue_position").selectExpr(
        "file_name",
        "queue_position",
        "size_bytes",
        "coalesce(attempts, 0) AS earlier_attempts",
        "last_status",
    )


def find_resent_files(listing_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return files modified since their last load. A run skips them by name unless forced."""
    loaded_df = fact_df.groupBy(*aliased_columns(file_name="source_file")).agg(
        *aliased_columns(last_loaded_at="max(loaded_at)", fact_rows="count(*)")
    )
    drop_files_df = listing_df.filter(_IS_DROP_FILE)
    return drop_files_df.join(loaded_df, "file_name").filter(
        "modified_at > last_loaded_at"
    )


def find_duplicate_files(listing_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Map each file with data to the earliest file with the same header and lines, in any order.

    Files are fingerprinted by summing two independent 64-bit line hashes. Sums ignore order,
    count duplicates and allow partial aggregation, so no file is sorted and no line is shuffled.
    """
    is_nonblank = f"NOT {is_blank('line')}"
    line_hashes = [f"xxhash64({seed}, line)" for seed in (1, 2)]
    fingerprint_exprs = [
        *(f"min_by({expr}, line_no)" for expr in line_hashes),
        *(
            f"sum(cast({expr} AS decimal(28, 0))) FILTER (WHERE {is_nonblank})"
            for expr in line_hashes
        ),
    ]
    files_df = scratch.materialize(
        lines_df.groupBy("file_name")
        .agg(
            *aliased_columns(
                data_lines=f"count_if({is_nonblank}) - min_by(int({is_nonblank}), line_no)",
                content=f"concat_ws(':', {', '.join(fingerprint_exprs)})",
            )
        )
        .filter("data_lines > 0")
        .join(listing_df, "file_name")
    )
    earliest_file = "min(struct(modified_at, file_name)).file_name"
    duplicates_df = (
        files_df.groupBy("content", "data_lines")
        .agg(*aliased_columns(earliest=earliest_file, copies="count(*)"))
        .filter("copies > 1")
    )
    return join_lookup(
        files_df, duplicates_df, ["content", "data_lines"], "left", "copies"
    ).selectExpr(
        "file_name",
        "data_lines",
        "coalesce(earliest, file_name) AS original_file",
        "coalesce(copies, 1) AS copies",
        "(file_name != earliest) IS TRUE AS is_duplicate",
    )
