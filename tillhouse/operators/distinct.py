"""Grouped aggregation that combines regular aggregates with exact distinct counts.

With multiple distinct counts, Spark expands each row once per count and shuffles every copy with
buffers for all the other aggregates. This module computes the regular aggregates separately and
shuffles only (group, id) pairs, which are distributed across all tasks regardless of group size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns

# Surrogate group ids are broadcast. Above this many groups, fall back to the grouping keys.
_MOST_NUMBERED_GROUPS = 500_000


@dataclass(frozen=True)
class DistinctCount:
    """A count of a column's distinct non-null values. `str()` gives the equivalent SQL aggregate."""

    column: str

    def __str__(self) -> str:
        return f"count(DISTINCT {self.column})"


Metrics = Mapping[str, str | DistinctCount]


def summarise(
    df: DataFrame, keys: Sequence[str], figures: Metrics, wide_keys: bool = False
) -> DataFrame:
    """Group by `keys` and compute the aggregates in `figures`, shuffling less than plain `groupBy`.

    All distinct-count columns must have the same type. Filter `df` rather than the result: Spark
    cannot push a later filter down to the distinct counts. With `wide_keys`, the regular aggregates
    are materialized eagerly, and ids are shuffled with a surrogate group id instead of the keys.
    """
    distinct_columns = {
        name: metric.column
        for name, metric in figures.items()
        if isinstance(metric, DistinctCount)
    }
    regular_aggs = {
        name: metric for name, metric in figures.items() if name not in distinct_columns
    }
    # Use a struct as the join key between aggregates and distinct counts so that null keys match.
    keyed = df.selectExpr(f"struct({', '.join(keys)}) AS _group", "*")
    groups = keyed.groupBy("_group").agg(*aliased_columns(**regular_aggs))
    join_key = "_group"
    if wide_keys:
        groups = scratch.materialize(
            groups.withColumn("_number", F.monotonically_increasing_id())
        )
        if groups.count() <= _MOST_NUMBERED_GROUPS:
            join_key = "_number"
            keyed = keyed.join(F.broadcast(groups.select("_group", join_key)), "_group")

    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(distinct_columns.values())
    )
    count_exprs = {
        name: f"count_if(seen.kind = {index})"
        for index, name in enumerate(distinct_columns)
    }
    counts = (
        keyed.selectExpr(
            join_key, f"stack({len(distinct_columns)}, {stack_args}) AS (kind, id)"
        )
        .filter("id IS NOT NULL")
        .selectExpr(f"struct({join_key}, kind, id) AS seen")
        .distinct()
        .groupBy(f"seen.{join_key}")
        .agg(*aliased_columns(**count_exprs))
    )
    output_exprs = (
        f"coalesce({name}, 0) AS {name}" if name in distinct_columns else name
        for name in figures
    )
    return groups.join(counts, join_key, "left").selectExpr("_group.*", *output_exprs)
