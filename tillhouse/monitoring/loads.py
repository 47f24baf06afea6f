"""Check that each source file is loaded into the fact table exactly once, in full and on time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import periods
from tillhouse.functions.file_names import file_branch, file_month_number
from tillhouse.functions.measures import percent, total
from tillhouse.functions.sales import HAS_POSITIVE_PRICE
from tillhouse.functions.sql import aliased_columns
from tillhouse.monitoring.runs import ATTEMPT_ORDER, SUCCEEDED, count_attempts_per_file
from tillhouse.operators.projection import with_pushdown_barrier


def reconcile(fact: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each file's fact row count with the count logged by its latest successful run."""
    fact_counts = fact.groupBy("source_file").agg(
        *aliased_columns(fact_rows="count(*)", loads="count(DISTINCT loaded_at)")
    )
    logged_counts = log.groupBy("source_file").agg(
        *aliased_columns(
            logged_rows=f"max_by(rows_clean, {ATTEMPT_ORDER}) FILTER (WHERE {SUCCEEDED})"
        )
    )
    verdict = """
        CASE WHEN difference = 0 THEN 'match'
             WHEN difference < 0 THEN 'short'
             WHEN difference > 0 THEN 'excess'
             WHEN fact_rows > 0 THEN 'unlogged'
             ELSE 'never_loaded'
        END"""
    return (
        fact_counts.join(logged_counts, "source_file", "full")
        .fillna(0, ["fact_rows", "loads"])
        .select("*", *aliased_columns(difference="fact_rows - logged_rows"))
        .select("*", *aliased_columns(verdict=verdict))
    )


def find_missing_drops(fact: DataFrame, log: DataFrame) -> DataFrame:
    """Return the months for which a branch has no file loaded, with any load attempts.

    Files are expected from the branch's first month through the latest month of any branch.
    """
    loaded_months = (
        _parse_branch_and_month(fact.select("source_file").distinct())
        .groupBy("branch")
        .agg(F.collect_set("month_number").alias("months"))
    )
    gaps = loaded_months.withColumn(
        "latest", loaded_months.agg(F.max(F.array_max("months"))).scalar()
    )
    gaps = gaps.selectExpr(
        "branch",
        "explode(array_except(sequence(array_min(months), latest), months)) month_number",
    )
    attempts = _parse_branch_and_month(count_attempts_per_file(log))
    return gaps.join(attempts, ["branch", "month_number"], "left").select(
        "branch",
        *aliased_columns(
            month_start=periods.first_day("month_number"),
            attempts="coalesce(attempts, 0)",
        ),
        "last_status",
    )


def summarise_late_rows(fact: DataFrame) -> DataFrame:
    """Summarise each month's sales by arrival lag, showing how late-arriving rows restated it."""
    per_file = (
        fact.filter(HAS_POSITIVE_PRICE)
        .groupBy("source_file", *aliased_columns(sale_month="trunc(txn_date, 'month')"))
        .agg(*aliased_columns(sale_rows="count(*)", revenue="sum(net_revenue)"))
    )
    months_late = (
        f"{file_month_number('source_file')} - {periods.month_number('sale_month')}"
    )
    cumulative_rows = (
        "sum(sale_rows) OVER (PARTITION BY sale_month ORDER BY months_late)"
    )
    total_rows = "sum(sale_rows) OVER (PARTITION BY sale_month)"
    return (
        with_pushdown_barrier(per_file, months_late=months_late)
        .filter("months_late IS NOT NULL")
        .groupBy("sale_month", "months_late")
        .agg(
            *aliased_columns(
                sale_rows="sum(sale_rows)", files="count(*)", revenue=total("revenue")
            )
        )
        .select(
            "*", *aliased_columns(complete_pct=percent(cumulative_rows, total_rows))
        )
    )


def check_file_volumes(fact: DataFrame, factor: float = 1.5) -> DataFrame:
    """Compare the row count of each monthly file's latest load with its expected count.

    The expected count is the branch mean, scaled by the month's seasonality across all branches.
    A file is flagged `low` (e.g. truncated) or `high` if it deviates by more than a factor of
    `factor` and by more than three Poisson standard deviations.
    """
    latest_loads = (
        fact.groupBy("source_file", "loaded_at")
        .count()
        .groupBy("source_file")
        .agg(*aliased_columns(fact_rows="max_by(count, loaded_at)"))
    )
    files = _parse_branch_and_month(latest_loads).select(
        "*", *aliased_columns(branch_mean="avg(fact_rows) OVER (PARTITION BY branch)")
    )
    # One row per calendar month, so this is small enough to broadcast.
    seasonality = files.groupBy("month_number").agg(
        *aliased_columns(season="sum(fact_rows) / sum(branch_mean)")
    )
    verdict = f"""
        CASE WHEN abs(fact_rows - expected_rows) <= 3 * sqrt(expected_rows) THEN 'usual'
             WHEN fact_rows * {factor} < expected_rows THEN 'low'
             WHEN fact_rows > expected_rows * {factor} THEN 'high'
             ELSE 'usual'
        END"""
    return (
        files.join(F.broadcast(seasonality), "month_number")
        .select(
            "source_file",
            "fact_rows",
            *aliased_columns(expected_rows="branch_mean * season"),
        )
        .select("*", *aliased_columns(verdict=verdict))
    )


def branch_scorecard(log: DataFrame) -> DataFrame:
    """Summarise each branch's failed attempts, rejection rate and days from month end to load.

    A file's row counts come from its latest successful run, and its load delay from its first.
    """
    success_filter = f"FILTER (WHERE {SUCCEEDED})"
    files = log.groupBy("source_file").agg(
        *aliased_columns(
            failures=f"count(*) - count(*) {success_filter}",
            loaded_on=f"date(min(run_timestamp) {success_filter})",
            rows_raw=f"max_by(rows_raw, {ATTEMPT_ORDER}) {success_filter}",
            rows_rejected=f"max_by(rows_rejected, {ATTEMPT_ORDER}) {success_filter}",
        )
    )
    days_to_load = f"datediff(loaded_on, last_day({periods.first_day('month_number')}))"
    by_branch = _parse_branch_and_month(files).groupBy("branch")
    return by_branch.agg(
        *aliased_columns(
            files="count(*)",
            files_never_loaded="count_if(loaded_on IS NULL)",
            failed_attempts="sum(failures)",
            rejection_rate_pct=percent("sum(rows_rejected)", "sum(rows_raw)"),
            avg_days_to_load=f"avg({days_to_load})",
            max_days_to_load=f"max({days_to_load})",
        )
    )


def _parse_branch_and_month(files: DataFrame) -> DataFrame:
    """Parse `branch` and `month_number` from file names, dropping files with non-standard names.

    Expects one row per file, so that names are not parsed for every sale.
    """
    parsed = with_pushdown_barrier(
        files,
        branch=file_branch("source_file"),
        month_number=file_month_number("source_file"),
    )
    return parsed.filter("branch IS NOT NULL")
