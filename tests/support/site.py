"""Ingestion test harness with a per-test drop folder, output directory and warehouse."""

from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import drop_lines, raw_row, write_lines
from tillhouse.ingest.job import IngestRun, run_ingest
from tillhouse.sources.drop_folder import DropFolder
from tillhouse.warehouse.store import Warehouse


class SimulatedCrash(BaseException):
    """Simulated process crash. Extends BaseException to bypass normal error handling."""


def stop(*_arguments, **_options) -> None:
    """Raise `SimulatedCrash`. Patch this over the step where a job should crash."""
    raise SimulatedCrash


class IngestHarness:
    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.drop_dir = root / "drop folder"
        self.drop_dir.mkdir()
        self.drop = DropFolder(spark, str(self.drop_dir))
        self.output_dir = str(root / "clean output")
        self.warehouse_dir = root / "ware house"
        self.warehouse = Warehouse(spark, str(self.warehouse_dir))

    def deliver(self, file_name: str, *transaction_ids: str, **overrides: str) -> None:
        """Write a CSV file to the drop folder with one sale per transaction ID."""
        rows = [
            raw_row(transaction_id=txn_id, **overrides) for txn_id in transaction_ids
        ]
        write_lines(self.drop_dir / file_name, drop_lines(rows))

    def ingest(self, **options) -> IngestRun:
        return run_ingest(self.drop, self.output_dir, self.warehouse, **options)

    def stored_ids(self) -> list[str]:
        return sorted_transaction_ids(self.warehouse.fact())

    def logged(self) -> Counter:
        """Count run log entries by source file and status."""
        rows = self.warehouse.run_log().select("source_file", "status").collect()
        return Counter(map(tuple, rows))


def sorted_transaction_ids(df: DataFrame) -> list[str]:
    """Return the sorted transaction IDs in `df`, including duplicates."""
    return sorted(txn_id for (txn_id,) in df.select("transaction_id").collect())
