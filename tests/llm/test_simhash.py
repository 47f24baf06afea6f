"""Test SimHash against a bit-by-bit reference, and components against an all-pairs comparison."""

import random
import re
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    min_id,
    prose,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows
from tillhouse.llm import documents as document_tables
from tillhouse.llm import queries, simhash

ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "One"),
    (5, "oNE\t"),
    (6, "É"),
    (7, "é"),
    (8, "same row twice"),
    (8, "same row twice"),
    (8, "same id, other text"),
    (None, prose(1, 50)),
    (9, prose(1, 50)),
    (None, prose(2, 50)),
    (10, prose(3, 50_000)),
    (11, prose(3, 50_000) + " more"),
    *((100 + i, f"{prose(4, 300)} {prose(i, 2)}") for i in range(60)),
]


@cache
def plain_fingerprint(text, size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_groups(fingerprints):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    ]
    return find_connected_components(range(len(fingerprints)), edges)


def brute_force(rows):
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    for i, group in find_near_duplicate_groups(fingerprints).items():
        yield rows[i][0], fingerprints[i], min_id(rows[member][0] for member in group)


@given(
    st.text("aB É\t\n\x1c\u00a0", max_size=40), st.integers(1, 4), st.integers(1, 50)
)
def test_fingerprint_matches_reference_for_any_chunk_size(text, size, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(document_tables, "_STRETCH_BYTES", chunk_bytes)
        assert simhash.compute_fingerprint(
            text.encode(), size
        ) % 2**64 == plain_fingerprint(text, size)


@pytest.mark.parametrize("fixed", [0, *simhash.build_covering_masks(3)])
def test_masks_cover_every_three_bit_difference_in_free_bits(fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, 3)], np.uint64
    )
    masks = np.array(simhash.build_covering_masks(3, fixed), np.uint64)
    assert (differences[:, np.newaxis] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(~masks).max() <= (16 if fixed else 32)


@pytest.mark.parametrize("crowded_from", [2, 10_000])
def test_components_match_brute_force_for_clusters_and_chains(
    spark, as_if_large, crowded_from
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(63) for _ in range(6)]
    for _ in range(700):
        parent = rng.choice([fingerprints[0], rng.choice(fingerprints)])
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        )
    rows = [(i, i, 0, value) for i, value in enumerate(fingerprints)]
    fingerprints_df = table(
        spark,
        rows,
        "doc_id bigint, id_key bigint, text_hash bigint, fingerprint bigint",
    )
    components_df = simhash._cluster_fingerprints(
        fingerprints_df, 3, crowded_from
    ).select("node", "leader.doc_id")
    expected = {
        fingerprints[i]: min(group)
        for i, group in find_near_duplicate_groups(fingerprints).items()
    }
    assert dict(components_df.collect()) == expected


def test_edge_case_rows_match_brute_force(spark):
    result_rows = simhash.find_near_duplicates(make_documents_df(spark, ROWS)).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, component) for doc_id, value, component in result_rows
    ]
    assert_same_rows(unsigned_rows, brute_force(ROWS))


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = simhash.drop_near_duplicates(docs)
    groups = {
        frozenset(g)
        for g in find_near_duplicate_groups(
            [plain_fingerprint(t) for _, t in ROWS]
        ).values()
    }
    assert deduped_df.dtypes == docs.dtypes
    expected = [(min_id(ROWS[i][0] for i in group),) for group in groups]
    assert_same_rows(deduped_df.select("doc_id").collect(), expected)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.001"
    expected = brute_force(read_stored_rows(folder, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.near_duplicates(spark, str(folder)).collect(),
        [(doc_id, f"{value:016x}", component) for doc_id, value, component in expected],
    )
