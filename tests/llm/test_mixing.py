"""Test source mix targets against iterative redistribution, and sampling against expected rates."""

from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import (
    has_python_operator,
    read_stored_rows,
    table,
    with_extra_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.mixing import MixConfig, plan_mix, mix_sources, weights_by_source


def make_source_documents_df(spark, rows, parts=3):
    return with_extra_columns(
        table(spark, rows, "doc_id bigint, text string, source string", parts)
    )


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([3, 1, 2])))
    targets = {}
    while weights:
        share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, weight in weights.items() if share * weight > 2 * sizes[name]
        ]
        if not over_cap:
            break
        for name in over_cap:
            targets[name] = 2.0 * sizes[name]
            del weights[name]
    return targets | {name: share * weight for name, weight in weights.items()}


def test_targets_match_hand_computed_values(spark):
    rows = [
        (1, "w " * 10, "a"),
        (2, "w " * 100, "b"),
        (3, "w " * 90, "c"),
        (4, "w", "unnamed"),
    ]
    config = MixConfig(
        weights_by_source({"a": 2, "b": 1, "c": 1}), budget=1.0, max_rate=3.0
    )
    plan = {
        row.source: row
        for row in plan_mix(make_source_documents_df(spark, rows), config).collect()
    }
    assert {name: row.target for name, row in plan.items()} == pytest.approx(
        {"a": 30, "b": 85.5, "c": 85.5, "unnamed": 0}
    )
    assert (plan["a"].copies, plan["unnamed"].copies) == (3, 0)


def test_excess_budget_samples_every_source_at_max_rate(spark):
    config = MixConfig(weights_by_source({}, others=1.0), budget=9.0)
    mixed_df = mix_sources(
        make_source_documents_df(spark, [(1, "a b", "x"), (2, "c", "y")]), config
    )
    assert sorted(row.doc_id for row in mixed_df.collect()) == [1, 1, 2, 2]


def test_handles_edge_case_rows_and_source_skew(spark, as_if_large):
    rows = [(i, "word " * (i % 7), "hot") for i in range(3000)]
    rows += [(3000 + i, "a\tb\x0bc\u00a0d\r\n", f"s{i % 11}") for i in range(2000)]
    rows += [
        (-1, None, "mute"),
        (-2, " \n", "mute"),
        (-3, "x " * 2000, None),
        (None, "x y", "Z"),
    ]
    rows += [(-4, "twice", "é"), (-4, "twice", "é")]
    rows += [(-5, "far", "\U0001f600"), (-6, "near", "\uffff")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())

    plan = plan_mix(make_source_documents_df(spark, rows), queries.MIX_CONFIG).collect()
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(sizes)
    )
    assert all(row.copies - int(row.rate) in (0, 1) and row.copies <= 2 for row in plan)
    hot_rows = [row for row in plan if row.source == "hot"]
    assert sum(row.size * row.copies for row in hot_rows) == pytest.approx(
        hot_rows[0].target, rel=0.03
    )

    docs = make_source_documents_df(spark, rows, parts=7)
    mixed_df = mix_sources(docs, queries.MIX_CONFIG)
    assert mixed_df.dtypes == docs.dtypes and not has_python_operator(mixed_df)
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert (
        Counter(doc_id for (doc_id,) in mixed_df.select("doc_id").collect())
        == planned_counts
    )


def test_handles_empty_input(spark):
    assert mix_sources(
        make_source_documents_df(spark, []), queries.MIX_CONFIG
    ).isEmpty()


def test_query_meets_targets_within_tolerance(spark, sample_data):
    folder = sample_data / "sf0.1"
    sizes, sampled_sizes = Counter(), Counter()
    for source, text in read_stored_rows(folder, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    rows = queries.source_mix(spark, str(folder)).collect()
    for row in rows:
        sampled_sizes[row.source] += row.taken
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(sizes)
    )
    assert sampled_sizes == pytest.approx(reference_targets(sizes), rel=0.08)
