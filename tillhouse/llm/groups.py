"""Cluster linked groups of identical items into near-duplicate groups by connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup


def with_component_leader(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `leader` to `nodes`: the minimum `first` in each node's connected component.

    `nodes` has one row per `node`, and `edges` has two columns of node ids.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    with_roots = scratch.materialize(
        joined.withColumn("root", F.coalesce("root", "node"))
    )
    leaders = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    with_leaders = join_lookup(
        with_roots, leaders.filter("size > 1"), ["root"], "left", weight="size"
    )
    return with_leaders.select(
        *nodes.columns, F.coalesce("leader", "first").alias("leader")
    )
