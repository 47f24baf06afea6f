"""Sums and exact distinct counts over many overlapping grouping sets.

GROUPING SETS would shuffle every row once per grouping set and distinct count. This module instead
rolls sums up from the finest-grain cells and shuffles each id once, with the cells it occurs in.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, aliased_columns, hash_prefixed_key

GroupingSets = Mapping[str, Sequence[str]]


def summarise_grouping_sets(
    df: DataFrame,
    grouping_sets: GroupingSets,
    sum_columns: Mapping[str, str],
    distinct_columns: Mapping[str, str],
) -> DataFrame:
    """Compute sums and distinct counts for each named grouping set.

    `sliced_by` holds the grouping set's name, and dimensions outside that set are null. The
    combined cardinality of all dimensions must not grow with the row count.
    """
    dimensions = _get_dimensions(grouping_sets)
    dimension_hashes = _hash_dimensions(dimensions)

    def build_key_struct(name: str) -> str:
        fields = (
            f"{column if column in grouping_sets[name] else 'NULL'} AS {column}"
            for column in dimensions
        )
        grouping_key = _grouping_key(
            [dimension_hashes[column] for column in grouping_sets[name]]
        )
        return f"struct({grouping_key} AS _slice, {literal(name)} AS sliced_by, {', '.join(fields)})"

    totals = (
        df.groupBy(*dimensions)
        .agg(
            *aliased_columns(
                **{name: f"sum({column})" for name, column in sum_columns.items()}
            )
        )
        .selectExpr(
            *sum_columns,
            f"inline(array({', '.join(map(build_key_struct, grouping_sets))}))",
        )
        .groupBy("_slice", "sliced_by", *dimensions)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in sum_columns}))
    )
    counts = _count_distinct(df, grouping_sets, distinct_columns)
    return (
        totals.join(counts, "_slice", "left")
        .drop("_slice")
        .fillna(0, list(distinct_columns))
    )


def _count_distinct(
    df: DataFrame, grouping_sets: GroupingSets, distinct_columns: Mapping[str, str]
) -> DataFrame:
    cell_fields = ", ".join(
        f"{hash_expr} AS {name}"
        for name, hash_expr in _hash_dimensions(_get_dimensions(grouping_sets)).items()
    )
    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(distinct_columns.values())
    )
    grouping_keys = (
        _grouping_key([f"cell.{column}" for column in columns])
        for columns in grouping_sets.values()
    )
    distinct_keys = f"array_distinct(flatten(transform(cells, cell -> array({', '.join(grouping_keys)}))))"
    count_exprs = {
        name: f"sum(if(kind = {index}, count, 0))"
        for index, name in enumerate(distinct_columns)
    }
    return (
        df.selectExpr(
            f"struct({cell_fields}) AS cell",
            f"stack({len(distinct_columns)}, {stack_args}) AS (kind, id)",
        )
        .filter("id IS NOT NULL")
        .groupBy(*hash_prefixed_key("id"), "kind")
        .agg(*aliased_columns(cells="collect_set(cell)"))
        # Most ids occur in a single cell, so grouping by cell set leaves few rows to explode.
        .groupBy("kind", "cells")
        .count()
        .selectExpr("kind", "count", f"explode({distinct_keys}) AS _slice")
        .groupBy("_slice")
        .agg(*aliased_columns(**count_exprs))
    )


def _get_dimensions(grouping_sets: GroupingSets) -> list[str]:
    return list(
        dict.fromkeys(
            column for columns in grouping_sets.values() for column in columns
        )
    )


def _hash_dimensions(dimensions: Sequence[str]) -> dict[str, str]:
    """Return a 64-bit hash expression for each dimension. Null values also get a hash."""
    return {name: f"xxhash64({index}, {name})" for index, name in enumerate(dimensions)}


def _grouping_key(hash_exprs: Sequence[str]) -> str:
    return " ^ ".join(["0L", *hash_exprs])
