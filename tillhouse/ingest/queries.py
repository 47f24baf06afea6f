"""Queries that preview the next ingest run and bulk load from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ingest import backlog, bulk_load
from tillhouse.sources.tables import read_fact, read_log, read_table


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop files the next run would process, in order, with their previous attempts."""
    listing = read_table(spark, data_dir, "drop_files")
    return backlog.pending_files(
        listing, read_fact(spark, data_dir), read_log(spark, data_dir)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drop files that were modified after loading and need a forced reload."""
    listing = read_table(spark, data_dir, "drop_files")
    return backlog.find_resent_files(listing, read_fact(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drop files that duplicate another file under a new name and would be loaded twice."""
    listing = read_table(spark, data_dir, "drop_files")
    return backlog.find_duplicate_files(
        listing, read_table(spark, data_dir, "drop_lines")
    )


def staged_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that a bulk load would parse, load and skip for each staged file."""
    return bulk_load.preview_load(read_table(spark, data_dir, "stage_lines")).counts


def staged_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged line that a bulk load would skip, with its first validation error."""
    return bulk_load.preview_load(read_table(spark, data_dir, "stage_lines")).errors
