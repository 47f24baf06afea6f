"""Cleaning and data quality queries over the `drop_rows` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import scratch
from tillhouse.cleaning import chain, profile, quality
from tillhouse.sources.tables import read_table, save_table


def _read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_rows")


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates within each file and count the occurrences of each raw row."""
    return chain.deduplicate(_read_raw_rows(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, repaired sales records that pass validation."""
    return chain.clean(_read_raw_rows(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, clean and rejected rows per file, with a breakdown by reject reason."""
    return quality.quality_report(_read_raw_rows(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected rows and their reject reasons to the `quarantine` table for resubmission."""
    rejected_df = quality.rejected_rows(_read_raw_rows(spark, data_dir))
    return save_table(
        rejected_df, output_dir or scratch.create_scratch_folder(spark), "quarantine"
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business rule violations per file and column, with an example value."""
    return quality.rule_violations(_read_raw_rows(spark, data_dir))


def repaired_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region, price, product name and quantity repaired during cleaning."""
    return quality.repaired_values(_read_raw_rows(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in valid rows that become null when cast and are thus missing from totals."""
    return quality.cast_failures(_read_raw_rows(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for each raw column."""
    return profile.profile_columns(_read_raw_rows(spark, data_dir))
