"""Jobs that modify existing fact rows.

A correction is computed from a few columns of the fact table. It is then either applied to a
warehouse in place, rewriting only the affected partitions, or written as a new table.
"""

from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.measures import total
from tillhouse.functions.sales import HAS_POSITIVE_PRICE
from tillhouse.functions.sql import literal, aliased_columns, hash_prefixed_key
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.schemas import FACT_COLUMNS
from tillhouse.sources.tables import save_table
from tillhouse.warehouse.store import Warehouse, utc_now

_LOCATION_KEYS = ("source_file", "yearmonth")
_LOAD_KEYS = ("source_file", "loaded_at")


class Correction(Protocol):
    """A set of changes to the fact table it was computed from.

    It deletes the rows that match `removed` and inserts the rows in `added`.
    """

    removed: Lookup
    added: DataFrame | None

    def changed(self) -> DataFrame:
        """Return the `source_file` and `yearmonth` of the inserted and deleted rows."""

    def apply(self, fact: DataFrame) -> DataFrame:
        """Apply the correction to the fact table, or to a subset that covers all of `changed`."""

    def report(self, corrected: DataFrame) -> DataFrame:
        """Build a report of the changes from the full corrected table."""


class SalesMerge:
    """An upsert of cleaned sales by transaction ID. Changed rows get a new `loaded_at`.

    For each ID, the incoming sale with the highest `row_id` replaces all existing rows with that
    ID. Sales with a null ID are always inserted. The report is the merged table with each row's
    `merge_action`.
    """

    def __init__(self, fact: DataFrame, sales: DataFrame):
        self._stamp = literal(utc_now())
        timestamped_sales = sales.withColumn("loaded_at", F.expr(self._stamp))
        self.added = _deduplicate_sales(timestamped_sales)

        incoming_ids = self.added.select("transaction_id").dropna()
        existing_keys = fact.select("transaction_id", *_LOCATION_KEYS)
        matched_keys = join_lookup(
            existing_keys, incoming_ids, ["transaction_id"], "semi"
        ).distinct()
        self.removed = Lookup(matched_keys, ["transaction_id"])

    def changed(self) -> DataFrame:
        return self.removed.table.select(*_LOCATION_KEYS).union(
            self.added.select(*_LOCATION_KEYS)
        )

    def apply(self, fact: DataFrame) -> DataFrame:
        return self.removed.unmatched(fact).unionByName(self.added)

    def report(self, corrected: DataFrame) -> DataFrame:
        upserted = corrected.filter(f"loaded_at = {self._stamp}")
        unchanged, updated, inserted = (
            df.withColumn("merge_action", F.lit(action))
            for action, df in [
                ("kept", corrected.filter(f"loaded_at IS DISTINCT FROM {self._stamp}")),
                ("updated", self.removed.join(upserted, "semi")),
                ("inserted", self.removed.join(upserted, "anti")),
            ]
        )
        return unchanged.union(updated).union(inserted)

    def restatement(self, fact: DataFrame) -> DataFrame:
        """Return how the merge would change reported sales and revenue in each affected month."""
        columns = ["transaction_id", "txn_date", "net_revenue"]
        existing = fact.filter(HAS_POSITIVE_PRICE).selectExpr(*columns, "-1 AS sign")
        incoming = self.added.selectExpr(*columns, "1 AS sign")
        changes = self.removed.join(existing, "semi").union(incoming)
        return changes.groupBy(
            *aliased_columns(month_start="trunc(txn_date, 'month')")
        ).agg(
            *aliased_columns(
                rows_removed="count_if(sign < 0)",
                rows_added="count_if(sign > 0)",
                revenue_change=total("coalesce(sign * net_revenue, 0)"),
            )
        )


class DuplicateLoadRepair:
    """Keeps only the latest load of each file, and reports per-file totals before and after."""

    def __init__(self, fact: DataFrame):
        load_stats = fact.groupBy(*_LOAD_KEYS).agg(
            *aliased_columns(sale_rows="count(*)", revenue="sum(net_revenue)"),
            *aliased_columns(months="collect_set(struct(yearmonth)).yearmonth"),
        )
        loads = scratch.materialize(load_stats)
        self._before = loads.groupBy("source_file").agg(
            *aliased_columns(
                loads="count(loaded_at)",
                kept_loaded_at="max(loaded_at)",
                rows_before="sum(sale_rows)",
                revenue_before=total("revenue"),
            )
        )
        reloaded_files = self._before.filter("loads > 1").select(
            "source_file", "kept_loaded_at"
        )
        superseded_loads = loads.join(reloaded_files, "source_file").filter(
            "loaded_at < kept_loaded_at"
        )
        self.removed = Lookup(
            superseded_loads.select(*_LOAD_KEYS, "months"), _LOAD_KEYS
        )
        self.added = None

    def changed(self) -> DataFrame:
        return self.removed.table.selectExpr(
            "source_file", "explode(months) AS yearmonth"
        )

    def apply(self, fact: DataFrame) -> DataFrame:
        return self.removed.unmatched(fact)

    def report(self, corrected: DataFrame) -> DataFrame:
        after = corrected.groupBy("source_file").agg(
            *aliased_columns(rows_after="count(*)", revenue_after=total("net_revenue"))
        )
        return self._before.join(after, "source_file").select(
            "source_file",
            "loads",
            "kept_loaded_at",
            "rows_before",
            "rows_after",
            "revenue_before",
            "revenue_after",
        )


def merge_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Apply a `SalesMerge` to a warehouse, and return its report."""
    return _correct_in_place(warehouse, SalesMerge(warehouse.fact(), sales))


def remove_double_loads(warehouse: Warehouse) -> DataFrame:
    """Apply a `DuplicateLoadRepair` to a warehouse, and return its report."""
    return _correct_in_place(warehouse, DuplicateLoadRepair(warehouse.fact()))


def write_corrected(
    fact: DataFrame, correction: Correction, output_dir: str
) -> DataFrame:
    """Write a corrected copy as `fact_txns` and return the report. Fail if the table exists."""
    corrected = save_table(
        correction.apply(fact), output_dir, "fact_txns", mode="errorifexists"
    )
    return correction.report(corrected)


def _correct_in_place(warehouse: Warehouse, correction: Correction) -> DataFrame:
    drop_matched = partial(
        correction.removed.unmatched, after_shuffle=warehouse.gathered
    )
    warehouse.rewrite(correction.changed(), drop_matched, correction.added)
    return correction.report(warehouse.fact())


def _deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Materialize `_get_latest_per_id`, shuffling only the ID column for non-duplicate sales."""
    materialized = scratch.materialize(
        sales.select("row_id", *FACT_COLUMNS), compression="zstd"
    )
    duplicate_ids = (
        materialized.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    possible_duplicates, unique_sales = Lookup(duplicate_ids, ["transaction_id"]).sieve(
        materialized
    )
    return unique_sales.drop("row_id").unionByName(
        scratch.materialize(_get_latest_per_id(possible_duplicates))
    )


def _get_latest_per_id(sales: DataFrame) -> DataFrame:
    """Return the latest sale for each transaction ID, plus all sales with a null ID."""
    dedup_keys = [
        *hash_prefixed_key("transaction_id"),
        F.expr("nvl2(transaction_id, NULL, row_id)"),
    ]
    latest = F.expr(f"max_by(struct({', '.join(FACT_COLUMNS)}), row_id) AS sale")
    return sales.groupBy(*dedup_keys).agg(latest).select("sale.*")
