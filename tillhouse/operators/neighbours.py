"""Count the other members that each member shares a group with, without enumerating pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.functions.sql import aliased_columns
from tillhouse.operators.joins import join_lookup


def count_neighbours(memberships: DataFrame, wide_threshold: int = 16) -> DataFrame:
    """Return `(member, neighbours)` counts from materialized, distinct `(group, member)` rows.

    Member ids must be integers. Each group is encoded as a bitmap of its members in 64-bit words,
    and a member's neighbours are the set bits in the union of its groups. Wide groups, with at
    least `wide_threshold` words, are not replicated per member: members of the same set of wide
    groups form a cohort (the `circle` column), whose union is computed once. Counts are exact in
    both cases.
    """
    group_bitmaps = memberships.groupBy(
        "group", *aliased_columns(word="member DIV 64")
    ).agg(*aliased_columns(bits="bit_or(shiftleft(1L, int(member % 64)))"))
    wide_groups = (
        group_bitmaps.groupBy("group").count().filter(f"count >= {wide_threshold}")
    )
    if wide_groups.isEmpty():
        partial_counts = _union_bitmaps(
            memberships, group_bitmaps, "member"
        ).selectExpr("member", "bit_count(bits) AS n")
    else:
        joined = join_lookup(
            memberships, wide_groups, ["group"], "left", weight="count"
        )
        partial_counts = _count_partial_unions(
            joined.filter("count IS NULL"),
            joined.filter("count IS NOT NULL"),
            group_bitmaps,
        )
    return partial_counts.groupBy("member").agg(
        *aliased_columns(neighbours="sum(n) - 1")
    )


def _union_bitmaps(
    memberships: DataFrame, group_bitmaps: DataFrame, key: str
) -> DataFrame:
    """Return the union of the group bitmaps for each value of the `key` column."""
    return (
        memberships.join(group_bitmaps, "group")
        .groupBy(key, "word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def _count_partial_unions(
    narrow: DataFrame, wide: DataFrame, group_bitmaps: DataFrame
) -> DataFrame:
    """Return `(member, n)` partial counts that sum to the cardinality of each member's union."""
    # Identify each cohort by a 128-bit fingerprint of its set of wide groups.
    hash_exprs = ", ".join(f"bit_xor(xxhash64({seed}, `group`))" for seed in (1, 2))
    cohorts = scratch.materialize(
        wide.groupBy("member").agg(
            *aliased_columns(circle=f"concat_ws(':', {hash_exprs})")
        )
    )
    representatives = cohorts.groupBy("circle").agg(F.min("member").alias("member"))
    cohort_bitmaps = scratch.materialize(
        _union_bitmaps(wide.join(representatives, "member"), group_bitmaps, "circle")
    )
    union_sizes = cohort_bitmaps.groupBy("circle").agg(
        *aliased_columns(n="sum(bit_count(bits))")
    )
    wide_counts = join_lookup(cohorts, union_sizes, ["circle"]).select("member", "n")

    narrow_bitmaps = _union_bitmaps(narrow, group_bitmaps, "member").join(
        cohorts, "member", "left"
    )
    already_counted = cohort_bitmaps.withColumnRenamed("bits", "counted")
    narrow_counts = join_lookup(
        narrow_bitmaps, already_counted, ["circle", "word"], "left"
    ).selectExpr("member", "bit_count(bits & ~coalesce(counted, 0L)) AS n")
    return wide_counts.unionByName(narrow_counts)
