"""Ingest run health metrics from the run log. Attempts are ordered by timestamp, then by id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import percent
from tillhouse.functions.periods import whole_seconds
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.ordering import with_running_totals
from tillhouse.schemas import SUCCESS
from tillhouse.warehouse.views import RUN_DETAILS

SUCCEEDED = f"status = '{SUCCESS}'"
ATTEMPT_ORDER = "struct(run_timestamp, log_id)"


def count_attempts_per_file(log: DataFrame) -> DataFrame:
    """Return the attempt count and latest status for each file."""
    return log.groupBy("source_file").agg(
        *aliased_columns(
            attempts="count(*)", last_status=f"max_by(status, {ATTEMPT_ORDER})"
        )
    )


def recent_runs(log: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest `count` attempts with the log view's columns, newest first."""
    latest_first = [F.desc("run_timestamp"), F.desc("log_id")]
    epoch_seconds = F.expr(whole_seconds("run_timestamp"))
    gap_seconds = epoch_seconds - F.lead(epoch_seconds).over(
        Window.orderBy(*latest_first)
    )
    # Fetch one extra row so the oldest returned attempt has a previous run to compare with.
    return (
        log.orderBy(*latest_first)
        .limit(count + 1)
        .selectExpr(*RUN_DETAILS)
        .withColumn("seconds_since_last_run", gap_seconds)
        .orderBy(*latest_first)
        .limit(count)
    )


def health_kpis(log: DataFrame) -> DataFrame:
    """Return the KPIs for the run health page as exactly one row, aggregated over all attempts."""
    return log.agg(
        *aliased_columns(
            total_runs="count(*)",
            successful_runs=f"count_if({SUCCEEDED})",
            failed_runs=f"count(*) - count_if({SUCCEEDED})",
            success_rate_pct=percent(f"count_if({SUCCEEDED})", "count(*)"),
            files_seen="count(DISTINCT source_file)",
            rows_loaded="coalesce(sum(rows_clean), 0)",
            rows_rejected="coalesce(sum(rows_rejected), 0)",
            rejection_rate_pct=percent("sum(rows_rejected)", "sum(rows_raw)"),
            last_run_at="max(run_timestamp)",
        )
    )


def status_distribution(log: DataFrame) -> DataFrame:
    """For each status, count attempts, rows, files that ever had it and files that have it now."""
    row_counts = {
        name: f"sum({name})" for name in ("rows_raw", "rows_clean", "rows_rejected")
    }
    return (
        log.groupBy("source_file", "status")
        .agg(
            *aliased_columns(
                runs="count(*)", latest=f"max({ATTEMPT_ORDER})", **row_counts
            )
        )
        .withColumn(
            "is_current", F.expr("latest = max(latest) OVER (PARTITION BY source_file)")
        )
        .groupBy("status")
        .agg(
            *aliased_columns(
                runs="sum(runs)",
                run_share_pct=percent("sum(runs)", "sum(sum(runs)) OVER ()"),
                files="count(*)",
                current_files="count_if(is_current)",
                **row_counts,
            )
        )
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed attempts per file, with its recovery time if any."""
    attempts = with_running_totals(
        log.select(
            "log_id",
            "run_timestamp",
            "source_file",
            "error_message",
            *aliased_columns(ok=SUCCEEDED),
        ),
        order_by=["run_timestamp", "log_id"],
        totals={"successes": "int(ok)"},
        group_by=["source_file"],
    )
    # Gaps and islands: a streak and the success that ends it have the same prior success count.
    streaks = attempts.groupBy(
        "source_file", *aliased_columns(spell="successes - int(ok)")
    ).agg(
        *aliased_columns(
            first_log_id=f"min_by(log_id, {ATTEMPT_ORDER})",
            started_at="min(run_timestamp)",
            failed_attempts="count_if(NOT ok)",
            last_error=f"max_by(error_message, {ATTEMPT_ORDER}) FILTER (WHERE NOT ok)",
            recovered_at="max(run_timestamp) FILTER (WHERE ok)",
        )
    )
    return streaks.filter("failed_attempts > 0").selectExpr(
        "first_log_id",
        "source_file",
        "started_at",
        "failed_attempts",
        "last_error",
        "recovered_at",
        f"{whole_seconds('recovered_at')} - {whole_seconds('started_at')} AS seconds_to_recover",
    )


def rejection_alerts(log: DataFrame, days: int = 90, factor: int = 3) -> DataFrame:
    """Return successful runs with over `factor` times the rejection rate of the prior `days`."""
    runs = log.filter(f"{SUCCEEDED} AND rows_raw > 0").select(
        "*", *aliased_columns(day="unix_date(date(run_timestamp))")
    )
    lookback_window = (
        f"OVER (ORDER BY day RANGE BETWEEN {days:d} PRECEDING AND 1 PRECEDING)"
    )
    # One row per calendar day.
    baselines = runs.groupBy("day").agg(
        *aliased_columns(
            baseline_runs=f"sum(count(*)) {lookback_window}",
            baseline_raw=f"sum(sum(rows_raw)) {lookback_window}",
            baseline_rejected=f"sum(sum(rows_rejected)) {lookback_window}",
        )
    )
    # Compare the rates by cross-multiplying as decimals to avoid rounding and overflow.
    exceeds_threshold = f"1BD * rows_rejected * baseline_raw > {factor}BD * baseline_rejected * rows_raw"
    return (
        runs.join(F.broadcast(baselines), "day")
        .filter(exceeds_threshold)
        .select(
            "log_id",
            "source_file",
            "run_timestamp",
            *aliased_columns(
                rejection_rate_pct=percent("rows_rejected", "rows_raw"),
                baseline_pct=percent("baseline_rejected", "baseline_raw"),
            ),
            "baseline_runs",
        )
    )
