"""Row numbers, ranks and running totals over groups too large for one task.

A window function sends a whole group to one task. These operators instead range-partition the
rows, process each partition independently, and add offsets from a table with one row per partition.
The sort keys should define a total order: rows that tie on every key land in the same partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def with_row_number(df: DataFrame, order_by: Order, output_column: str) -> DataFrame:
    """Add a consecutive global row number starting at 1, using a single shuffle."""
    sorted_df = _materialize_sorted_ranges(df, order_by)
    numbered = sorted_df.withColumn(
        output_column, F.expr(f"_slot % {_IDS_PER_PARTITION} + 1")
    )
    return _add_partition_offsets(numbered, sorted_df, [], {output_column: "1"}).drop(
        "_range", "_slot"
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    totals: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive running totals. `totals` maps column names to non-null SQL expressions."""
    sorted_df = _materialize_sorted_ranges(df, [*group_by, *order_by])
    return _accumulate(sorted_df, sorted_df, group_by, totals).drop("_range", "_slot")


def with_rank(
    df: DataFrame,
    score: str,
    id_columns: Sequence[str],
    output_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Rank by `score` descending, with nulls last. Ties share a rank and leave a gap.

    `id_columns` uniquely identify rows within a group, so a large tie can span several partitions.
    """
    sorted_df = _materialize_sorted_ranges(
        df, [*group_by, F.desc_nulls_last(score), *id_columns]
    )
    numbered = _accumulate(sorted_df, sorted_df, group_by, {"_in_group": "1"})
    numbered = _accumulate(numbered, sorted_df, [*group_by, score], {"_in_tie": "1"})
    return numbered.select(
        *df.columns, *aliased_columns(**{output_column: "_in_group - _in_tie + 1"})
    )


def _materialize_sorted_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort and materialize `df` to pin the range boundaries, which Spark picks by random sampling."""
    position_columns = aliased_columns(
        _range="spark_partition_id()", _slot="monotonically_increasing_id()"
    )
    return scratch.materialize(df.orderBy(*order_by).select("*", *position_columns))


def _accumulate(
    df: DataFrame,
    sorted_df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    running_window = (
        Window.partitionBy("_range", *group_by)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = {
        name: F.expr(f"sum({expr})").over(running_window)
        for name, expr in totals.items()
    }
    return _add_partition_offsets(
        df.withColumns(local_totals), sorted_df, group_by, totals
    )


def _add_partition_offsets(
    df: DataFrame,
    sorted_df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add each group's total from earlier partitions to its partition-local running totals.

    Only a partition's last group can continue into the next, so there is one offset per partition.
    """
    if len(sorted_df.inputFiles()) <= 1 and sorted_df.filter("_range > 0").isEmpty():
        return df
    group_key = f"struct({', '.join(['true', *group_by])})"
    group_totals = sorted_df.groupBy("_range", *aliased_columns(_group=group_key)).agg(
        *aliased_columns(
            _end="max(_slot)", **{name: f"sum({expr})" for name, expr in totals.items()}
        )
    )
    last_groups = group_totals.groupBy("_range").agg(
        *aliased_columns(
            **{name: f"max_by({name}, _end)" for name in ["_group", *totals]}
        )
    )
    running_window = "OVER (PARTITION BY _group ORDER BY _range)"
    offsets = last_groups.select(
        "_group",
        *aliased_columns(_next_range="lead(_range) OVER (ORDER BY _range)"),
        *aliased_columns(
            **{f"_carried_{name}": f"sum({name}) {running_window}" for name in totals}
        ),
    )
    join_condition = F.expr(f"_range = _next_range AND _group = {group_key}")
    return (
        df.join(F.broadcast(offsets), join_condition, "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_carried_{name}, 0)") for name in totals}
        )
        .drop(*offsets.columns)
    )
