"""Detect duplicate transactions that per-file deduplication cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.neighbours import count_neighbours
from tillhouse.operators.ordering import with_row_number

# Rows with the same transaction id are distinct versions if any of these columns differ.
_VERSION_COLUMNS = (
    "txn_date",
    "customer_id",
    "units_sold",
    "net_revenue",
    "return_flag",
)


def find_duplicate_transactions(fact: DataFrame) -> DataFrame:
    """Return each duplicated id with its row, file and version counts and first and last file."""
    load_order = "struct(loaded_at, source_file)"
    duplicates = _filter_to_duplicate_ids(
        fact, "source_file", "loaded_at", *_VERSION_COLUMNS
    )
    return duplicates.groupBy("transaction_id").agg(
        *aliased_columns(
            fact_rows="count(*)",
            files="count(DISTINCT source_file)",
            versions=f"count(DISTINCT struct({', '.join(_VERSION_COLUMNS)}))",
            first_file=f"min({load_order}).source_file",
            last_file=f"max({load_order}).source_file",
        )
    )


def group_overlapping_files(fact: DataFrame) -> DataFrame:
    """Group files that share transactions, directly or transitively, and must be reloaded together.

    A group is named after its first file by name. `linked_files` counts a file's direct overlaps.
    """
    files = with_row_number(
        fact.select("source_file").distinct(), ["source_file"], "member"
    )
    txn_files = _filter_to_duplicate_ids(fact, "source_file").distinct()
    txn_file_ids = join_lookup(txn_files, files, ["source_file"])
    memberships = scratch.materialize(
        txn_file_ids.selectExpr("transaction_id AS `group`", "member")
    )
    # Linking each file to the first file with that id gives the same components as all pairs would.
    shared_txns = (
        memberships.groupBy("group")
        .agg(*aliased_columns(first_holder="min(member)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges = join_lookup(memberships, shared_txns, ["group"], weight="holders")
    roots = connected_components(edges.select("member", "first_holder")).toDF(
        "member", "root"
    )

    file_roots = files.join(roots, "member", "left").withColumn(
        "root", F.coalesce("root", "member")
    )
    groups = file_roots.groupBy("root").agg(
        *aliased_columns(group_file="min(source_file)", group_size="count(*)")
    )
    return (
        join_lookup(file_roots, groups, ["root"], weight="group_size")
        .join(count_neighbours(memberships), "member", "left")
        .withColumn("linked_files", F.expr("coalesce(neighbours, 0)"))
        .select("source_file", "group_file", "group_size", "linked_files")
    )


def _filter_to_duplicate_ids(fact: DataFrame, *columns: str) -> DataFrame:
    """Return `transaction_id` and `columns` for rows whose id occurs more than once.

    Duplicates are rare, so they are found from the id alone before other columns are processed.
    """
    transactions = fact.filter("transaction_id IS NOT NULL").select(
        "transaction_id", *columns
    )
    duplicate_ids = transactions.groupBy("transaction_id").count().filter("count > 1")
    return join_lookup(
        transactions, duplicate_ids, ["transaction_id"], "semi", weight="count"
    )
