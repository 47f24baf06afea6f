"""Column profiling for raw data before cleaning."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.schemas import RAW_COLUMNS


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode for each raw column."""
    frequencies_df = (
        raw_df.selectExpr(
            f"posexplode(array({', '.join(RAW_COLUMNS)})) AS (position, value)"
        )
        .groupBy("position", "value")
        .count()
    )
    # Add a zero-count null per column so that every column is reported, even for empty input.
    placeholders_df = raw_df.sparkSession.range(
        0, len(RAW_COLUMNS), numPartitions=1
    ).select(*aliased_columns(position="int(id)", value="string(NULL)", count="0L"))
    mode_expr = "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    quoted_names = ", ".join(f"'{name}'" for name in RAW_COLUMNS)
    return (
        frequencies_df.unionByName(placeholders_df)
        .groupBy("position")
        .agg(
            *aliased_columns(
                column_name=f"elt(position + 1, {quoted_names})",
                null_values="sum(if(value IS NULL, count, 0))",
                blank_values="sum(if(trim(value) = '', count, 0))",
                distinct_values="count(value)",
                max_length="max(length(value))",
                top_value=f"({mode_expr}).value",
                top_count="max(if(value IS NULL, 0, count))",
            )
        )
        .drop("position")
    )
