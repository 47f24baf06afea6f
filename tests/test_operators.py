"""Tests comparing the distributed operators with brute-force results on skewed data."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from random import Random

import pytest

from tests.support.compare import assert_same_rows
from tillhouse.operators import distinct
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import pack_baskets, count_pairs
from tillhouse.operators.distinct import DistinctCount, summarise
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.neighbours import count_neighbours
from tillhouse.operators.ordering import with_row_number, with_rank, with_running_totals
from tillhouse.operators.quantiles import compute_order_statistics
from tillhouse.operators.slices import summarise_grouping_sets
from tillhouse.session import changed_settings
from tillhouse.sources.tables import from_records

pytestmark = pytest.mark.usefixtures("as_if_large")


def table(spark, rows, **columns):
    return from_records(spark, [dict(zip(columns, row)) for row in rows], columns)


@pytest.fixture
def scores():
    rng = Random(3)
    teams = [None, "a", "b", "b", "b", "b", "c"]
    values = [None, -2.5, 0.0, 7.0, 7.0, 7.0, 7.0]
    return [(rng.choice(teams), rng.choice([*values, n / 7]), n) for n in range(600)]


@pytest.fixture
def score_table(spark, scores):
    return table(spark, scores, team="string", score="double", id="bigint")


def test_row_numbers_are_consecutive_across_range_partitions(score_table, scores):
    numbered_df = with_row_number(score_table, [score_table["id"].desc()], "position")
    assert_same_rows(numbered_df.collect(), [(*row, 600 - row[2]) for row in scores])


def test_running_totals_reset_per_group(score_table, scores):
    expected = []
    for team in {row[0] for row in scores}:
        rows = [row for row in scores if row[0] == team]
        expected += [
            (*row, total)
            for row, total in zip(rows, accumulate(row[2] for row in rows))
        ]
    totals_df = with_running_totals(score_table, ["id"], {"total": "id"}, ["team"])
    assert_same_rows(totals_df.collect(), expected)


def test_ties_share_rank_across_range_partitions(spark, score_table, scores):
    def expected_rank(team, score):
        team_scores = [
            other
            for other_team, other, _ in scores
            if other_team == team and other is not None
        ]
        return 1 + sum(score is None or other > score for other in team_scores)

    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked_rows = with_rank(
            score_table, "score", ["id"], "rank", ["team"]
        ).collect()
    assert_same_rows(ranked_rows, [(*row, expected_rank(*row[:2])) for row in scores])


def test_order_statistics_are_exact(spark, scores):
    extremes = [-1e308, -1e-300, 1e-300, 7.000001, 7.000002, 1e308, float("inf")]
    rows = [row[:2] for row in scores] + [("wide", value) for value in extremes]
    rows += [("one", 1.0), ("none", None)]
    scores_by_team = defaultdict(list)
    for team, score in rows:
        if score is not None:
            scores_by_team[team].append(score)
    expected = [
        (team, min(values), sorted(values)[len(values) // 2], max(values))
        for team, values in scores_by_team.items()
    ]
    positions = {"lowest": "1", "middle": "n DIV 2 + 1", "highest": "n"}
    scores_df = table(spark, rows, team="string", score="double")
    result_df = compute_order_statistics(scores_df, ["team"], "score", positions)
    assert_same_rows(result_df.collect(), expected)


@pytest.fixture
def visits(score_table):
    """Return visits skewed towards one visitor, with only null visitors for one team."""
    visitor_expr = "if(team <=> 'c', NULL, if(id % 3 = 0, id % 50, 0)) AS visitor"
    return score_table.selectExpr(
        "*", visitor_expr, "if(id % 4 = 0, NULL, id % 2) AS shift"
    )


def test_summarise_matches_group_by(spark, visits):
    aggregations = {
        "total": "sum(id)",
        "people": DistinctCount("visitor"),
        "visits": DistinctCount("id"),
    }
    summary_df = summarise(visits, ["team", "shift"], aggregations)
    expected_df = spark.sql(
        "SELECT team, shift, sum(id), count(DISTINCT visitor), count(DISTINCT id)"
        " FROM {visits} GROUP BY team, shift",
        visits=visits,
    )
    assert_same_rows(summary_df.collect(), expected_df.collect())


@pytest.mark.parametrize(("most_groups", "is_numbered"), [(100, True), (2, False)])
def test_wide_keys_use_surrogate_ids_within_group_limit(
    visits, monkeypatch, most_groups, is_numbered
):
    monkeypatch.setattr(distinct, "_MOST_NUMBERED_GROUPS", most_groups)
    aggregations = {
        "total": "sum(id)",
        "people": DistinctCount("visitor"),
        "visits": DistinctCount("id"),
    }
    summary_df = summarise(visits, ["team", "shift"], aggregations, wide_keys=True)
    assert_same_rows(
        summary_df.collect(),
        summarise(visits, ["team", "shift"], aggregations).collect(),
    )
    plan = summary_df._jdf.queryExecution().analyzed().toString()
    assert ("struct(_number" in plan, "struct(_group" in plan) == (
        is_numbered,
        not is_numbered,
    )


def test_grouping_sets_match_cube(spark, visits):
    grouping_sets = {"0": ["team", "shift"], "1": ["team"], "2": ["shift"], "3": []}
    result_df = summarise_grouping_sets(
        visits, grouping_sets, {"total": "id"}, {"people": "visitor", "visits": "id"}
    )
    expected_df = spark.sql(
        "SELECT string(grouping_id()), team, shift, sum(id), count(DISTINCT visitor),"
        " count(DISTINCT id) FROM {visits} GROUP BY CUBE (team, shift)",
        visits=visits,
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("threshold", "weight"), [("10MB", None), ("-1", None), ("-1", "size")]
)
def test_join_lookup_matches_null_safe_join(spark, score_table, how, threshold, weight):
    sizes = [("b", 9), ("b", 8), (None, 2), ("a", 1), ("z", 0)]
    teams_df = table(spark, sizes, team="string", size="int")
    renamed_df = teams_df.withColumnRenamed("team", "other")
    join_condition = score_table["team"].eqNullSafe(renamed_df["other"])
    expected_df = score_table.join(renamed_df, join_condition, how).drop("other")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_lookup(score_table, teams_df, ["team"], how, weight)
        assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.parametrize("hot_key", ["0L", "bigint(NULL)"])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, hot_key):
    skewed_df = spark.range(30_000).selectExpr(
        "id", f"if(id % 10 = 0, id, {hot_key}) AS key"
    )
    joined_df = join_lookup(skewed_df, spark.range(30_000).toDF("key"), ["key"], "left")
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 5 and max(count for _, count in partition_sizes) < 9_000
    )


def test_partially_null_keys_are_salted_only_when_hot(spark):
    key_expr = "if(id % 2 = 0, 0, id % 10000) AS key"
    skewed_df = spark.range(100_000).selectExpr("id", key_expr, "string(NULL) AS kind")
    joined_df = join_lookup(
        skewed_df, skewed_df.select("key", "kind").distinct(), ["key", "kind"]
    )
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    partitions_per_key = Counter(key for key, _ in set(key_partitions))
    assert len(key_partitions) == 100_000 and partitions_per_key.pop(0) == 5
    assert sum(count > 1 for count in partitions_per_key.values()) < 10


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(30_000, numPartitions=100).selectExpr("0L AS key")
    joined_df = join_lookup(duplicates_df, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 5
        and max(count for _, count in partition_sizes) < 10_000
    )


@pytest.mark.parametrize("shape", ["chain", "sorted chain", "star", "sparse", "none"])
def test_connected_components(spark, shape):
    rng = Random(5)
    nodes = rng.sample(range(-100, 10**12), 1500)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "sorted chain": [(n, n + 1) for n in range(1500)],
        "star": [(max(nodes), node) for node in nodes],
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(800)],
        "none": [],
    }[shape]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node > min(members)
    ]
    result_df = connected_components(table(spark, edges, a="bigint", b="bigint"))
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("wide_from", [1, 4, 1000])
def test_neighbour_counts_are_independent_of_wide_group_threshold(spark, wide_from):
    rng = Random(7)
    groups = [
        set(rng.sample(range(900), size)) for size in [500, 300, 40, 1, *[2, 3] * 100]
    ]
    rows = [(f"g{n}", member) for n, group in enumerate(groups) for member in group]
    expected = [
        (member, len(set().union(*(group for group in groups if member in group))) - 1)
        for member in set().union(*groups)
    ]
    counts_df = count_neighbours(
        table(spark, rows, group="string", member="bigint"), wide_from
    )
    assert_same_rows(counts_df.collect(), expected)


@pytest.mark.parametrize("item_count", [5, 256, 600])
def test_count_pairs_handles_basket_with_half_of_all_items(spark, item_count):
    rng = Random(9)
    baskets = [rng.choices(range(item_count), k=6) for _ in range(400)]
    baskets.append(range(1, item_count, 2))
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(set(basket)), 2)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        packed_df = pack_baskets(table(spark, rows, basket="int", item="bigint"))
        counts_df = count_pairs(packed_df, item_count)
        assert {(a, b): n for a, b, n in counts_df.collect()} == expected
