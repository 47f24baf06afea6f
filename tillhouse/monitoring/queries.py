"""Entry points for monitoring the `fact_txns` and `run_log` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.monitoring import loads, overlaps, runs, values
from tillhouse.sources.tables import read_fact, read_log


def recent_runs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most recent file load attempts, newest first."""
    return runs.recent_runs(read_log(spark, data_dir), count)


def run_health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, success rate, rows loaded and rows rejected across the whole log."""
    return runs.health_kpis(read_log(spark, data_dir))


def file_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of attempts, files and rows by run status."""
    return runs.status_distribution(read_log(spark, data_dir))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's streaks of consecutive failed attempts and their time to recovery."""
    return runs.find_failure_streaks(read_log(spark, data_dir))


def rejection_alerts(
    spark: SparkSession, data_dir: str, days: int = 90, factor: int = 3
) -> DataFrame:
    """Return runs whose rejection rate is far above that of recent runs."""
    return runs.rejection_alerts(read_log(spark, data_dir), days, factor)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's logged row count with its row count in the fact table."""
    return loads.reconcile(read_fact(spark, data_dir), read_log(spark, data_dir))


def missing_monthly_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months for which a branch has no file loaded."""
    return loads.find_missing_drops(
        read_fact(spark, data_dir), read_log(spark, data_dir)
    )


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much of each month's sales arrived in other months' files."""
    return loads.summarise_late_rows(read_fact(spark, data_dir))


def file_volume_check(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Compare each monthly file's row count with the expected count for its branch and month."""
    return loads.check_file_volumes(read_fact(spark, data_dir), factor)


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each branch's failed attempts, rejection rate and days from month end to load."""
    return loads.branch_scorecard(read_log(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transactions and whether their versions conflict."""
    return overlaps.find_duplicate_transactions(read_fact(spark, data_dir))


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loaded files that share transactions, directly or transitively."""
    return overlaps.group_overlapping_files(read_fact(spark, data_dir))


def amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored amounts that are inconsistent with a sale's units, price, discount and cost."""
    return values.audit_amounts(read_fact(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 4) -> DataFrame:
    """Find sales priced far from their product's typical price, e.g. misplaced decimal points."""
    return values.find_price_outliers(read_fact(spark, data_dir), factor)
