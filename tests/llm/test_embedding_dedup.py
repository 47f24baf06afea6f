"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import (
    find_connected_components,
    min_id,
    read_stored_rows,
    table,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.projections import TRAILING_SIGNS, SearchPasses, SearchConfig


def make_embeddings_df(spark, rows):
    return with_extra_columns(
        table(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )


def brute_force(rows, threshold=0.93):
    vector_groups = defaultdict(dict)
    for i, (_, vector, label) in enumerate(rows):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if label is not None and is_finite and any(vector):
            vector_groups[label, len(vector)][i] = np.array(vector) / math.hypot(
                *vector
            )
    edges = []
    for unit_vectors in vector_groups.values():
        row_indices, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        similar_pairs = np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
        edges += [(row_indices[i], row_indices[j]) for i, j in similar_pairs]
    degrees = Counter(node for edge in edges for node in edge)
    for i, component in find_connected_components(range(len(rows)), edges).items():
        canonical_id = min_id(rows[member][0] for member in component)
        yield rows[i][0], degrees[i], canonical_id, rows[i][0] == canonical_id


def test_edge_case_vectors_match_brute_force(spark):
    def make_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, make_vector(0), 1),
        (21, make_vector(21.5), 1),
        (22, make_vector(43), 1),
        (23, make_vector(64.7), 1),
    ]
    rows += [
        (24, make_vector(0), 2),
        (25, make_vector(0), None),
        (26, make_vector(0), None),
        (27, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(28, [1e300, 0.0], 1), (29, [1e-300, -0.0], 1), (30, [1e-300, 0.0], 1)]
    rows += [
        (31, make_vector(180), 1),
        (31, make_vector(180), 1),
        (None, make_vector(181), 1),
        (None, make_vector(270), 1),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows)).collect(),
        brute_force(rows),
    )


def test_finds_all_pairs_in_cluster_larger_than_window(spark, as_if_large):
    rng = np.random.default_rng(0)
    cluster = rng.standard_normal(16) + 0.2 * rng.standard_normal((250, 16))
    scattered = rng.standard_normal((200, 16))
    perturbed = scattered + 0.35 * rng.standard_normal((200, 16))
    points = np.vstack(
        [cluster, scattered, perturbed, np.repeat(cluster[:1], 50, axis=0)]
    )
    rows = [(i, point.tolist(), i % 2) for i, point in enumerate(points)]
    expected = list(brute_force(rows))
    assert max(degree for _, degree, *_ in expected) > 100
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows),
        SearchConfig(window=8, block=32, miss_rate=1e-5),
    )
    assert_same_rows(result_df.collect(), expected)


def test_miss_rate_bound_holds_across_dataset_sizes():
    config = SearchConfig()
    collision_prob = 1 - math.acos(config.threshold) / math.pi
    for num_vectors in (0, 10, 10**4, 10**7, 10**10):
        num_signs = config.leading_signs(num_vectors)
        assert num_vectors / 2**num_signs <= config.window
        assert (1 - collision_prob**num_signs) ** config.passes(
            num_signs
        ) <= config.miss_rate


def test_observed_miss_rate_at_threshold_is_within_tolerance():
    angle = math.acos(SearchConfig().threshold)
    pair = np.array([[1, 0], [math.cos(angle), math.sin(angle)]])
    miss_count = 0
    for seed in range(1000):
        config = SearchConfig(miss_rate=0.05, seed=seed)
        passes = SearchPasses(config, 10_000)
        signatures = passes.signatures(pair)
        left_prefixes, right_prefixes = passes.keys(signatures) >> TRAILING_SIGNS
        distance = np.unpackbits(signatures[0] ^ signatures[1]).sum()
        miss_count += (
            left_prefixes != right_prefixes
        ).all() or distance > config.max_distance()
    assert 20 <= miss_count <= 65


def test_pair_found_only_by_window_scan_is_counted_once(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.standard_normal((100, 32)), 2, axis=0)
    points += 0.2 * rng.standard_normal(points.shape)
    config = SearchConfig(miss_rate=0.02, window=199)
    passes = SearchPasses(config, len(points))
    prefixes = passes.keys(passes.signatures(points)) >> TRAILING_SIGNS
    assert prefixes.shape[1] > 1 and (prefixes[::2] != prefixes[1::2]).all(axis=1).any()
    rows = [(i, point.tolist(), 0) for i, point in enumerate(points)]
    assert_same_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), config).collect(),
        brute_force(rows),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.01"
    expected = brute_force(
        read_stored_rows(folder, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(
        queries.near_duplicate_vectors(spark, str(folder)).collect(), expected
    )
