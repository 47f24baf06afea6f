"""Test helpers for building small synthetic corpora."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size bucket slot page copy copies others id_key text_hash rate draw line shard spans "
    "kept node root first count length start position score host path rule number _salt"
).split()


def prose(seed: int, words: int, letters: str = "abcdefghijklmnopqrstuvwxyzéß") -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `rows` with the given number of partitions."""
    names = [column.split()[0] for column in schema.split(", ")]
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).repartition(num_partitions)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows and add the extra test columns."""
    return with_extra_columns(
        table(spark, rows, "doc_id bigint, text string", num_partitions)
    )


def with_extra_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a column with a dotted name, and a map column."""
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("k"), F.lit("v"))}
    )


def read_stored_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `folder` as row tuples."""
    arrow_table = pq.read_table(folder / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def min_id(ids: Iterable[int | None]) -> int | None:
    """Return the lowest non-null ID, or None if there is none."""
    return min((row_id for row_id in ids if row_id is not None), default=None)


def has_python_operator(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
