"""Exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_running_totals

# Log-scale bins are 0.4% wide, so fewer than 400,000 cover the full range of a double.
_BINS_PER_LOG_UNIT = 256


def compute_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    positions: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with the value at each of `positions` in ascending sort order.

    `positions` maps each output column to a 1-based position, written as a SQL expression over `n`,
    the group's non-null value count: `{"median": "(n + 1) DIV 2"}`.

    Spark's exact percentile holds all of a group's values in one task. This instead uses a
    histogram to locate each position's bin and sorts only those bins' distinct values, in parallel.
    """
    as_double = f"nanvl(double({value_column}), double('Infinity'))"
    binned = df.filter(f"{value_column} IS NOT NULL").select(
        *group_by,
        value_column,
        *aliased_columns(
            _bin=f"floor(sign({as_double}) * log1p(abs({as_double})) * {_BINS_PER_LOG_UNIT})"
        ),
    )
    bin_keys = [*group_by, "_bin"]
    candidates = (
        join_lookup(binned, _find_target_bins(binned, group_by, positions), bin_keys)
        .groupBy(*bin_keys, *positions, value_column)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = with_running_totals(
        candidates, [value_column], {"_through": "_rows"}, bin_keys
    )
    statistic_exprs = {
        name: f"min({value_column}) FILTER (WHERE {name} > _through - _rows AND {name} <= _through)"
        for name in positions
    }
    return cumulative_counts.groupBy(*group_by).agg(*aliased_columns(**statistic_exprs))


def _find_target_bins(
    binned: DataFrame, group_by: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Return the bins containing a requested position, with positions relative to the bin start."""
    partition_clause = f"PARTITION BY {', '.join(group_by)}"
    histogram = binned.groupBy(*group_by, "_bin").agg(F.count("*").alias("_rows"))
    return (
        histogram.select(
            "*",
            *aliased_columns(
                n=f"sum(_rows) OVER ({partition_clause})",
                _before=f"sum(_rows) OVER ({partition_clause} ORDER BY _bin) - _rows",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                **{
                    name: f"({position}) - _before"
                    for name, position in positions.items()
                }
            ),
        )
        .filter(" OR ".join(f"{name} BETWEEN 1 AND _rows" for name in positions))
        .select(*group_by, "_bin", *positions)
    )
