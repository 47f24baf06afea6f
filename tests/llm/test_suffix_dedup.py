"""Test duplicate substring removal against a brute-force sliding window count."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, prose, read_stored_rows
from tests.support.compare import assert_same_rows
from tillhouse.llm import queries, suffix_dedup, suffix_runs
from tillhouse.llm.anchors import anchored_suffixes
from tillhouse.llm.documents import identity_columns, text_bytes

small_alphabet_bytes = st.text("ab", max_size=60).map(str.encode)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        dup_mask, span_end = [], 0
        for pos in range(len(text)):
            if window_counts[text[pos : pos + length]] > 1:
                span_end = pos + length
            dup_mask.append(pos < span_end)
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(text)), dup_mask.__getitem__)
            if is_dup
        ]
        deduped = bytes(byte for byte, is_dup in zip(text, dup_mask) if not is_dup)
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped


def assert_matches_brute_force(spark, rows, length, **options):
    result = suffix_dedup.remove_duplicate_substrings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (doc_id, size, [*map(tuple, spans)], deduped)
        for doc_id, size, spans, deduped in result
    ]
    assert_same_rows(actual, brute_force(rows, length))


def make_sorted_run(strings):
    return suffix_runs.sort_run(
        (text, text[::-1], (i, -i, 7)) for i, text in enumerate(strings)
    )


def make_pieces(texts):
    return [(text, (doc_id, 0, 0)) for doc_id, text in enumerate(texts)]


@given(st.lists(small_alphabet_bytes, min_size=1))
def test_front_coding_round_trips(strings):
    assert list(
        suffix_runs.decode(suffix_runs.encode(make_sorted_run(strings)))
    ) == list(make_sorted_run(strings))


@given(st.lists(st.lists(small_alphabet_bytes, max_size=8), max_size=11))
def test_merge_returns_sorted_entries_with_common_prefix_lengths(runs):
    merged = list(suffix_runs.merge([make_sorted_run(strings) for strings in runs]))
    sorted_texts = sorted(text for strings in runs for text in strings)
    assert [entry[1] for entry in merged] == sorted_texts
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_texts], sorted_texts)
    ]
    assert [entry[0] for entry in merged] == prefix_lengths


def test_merge_skips_known_common_prefix(monkeypatch):
    runs = [
        list(make_sorted_run(b"x" * 50 + bytes([i, run]) for i in range(40)))
        for run in range(8)
    ]
    offsets = []
    original_common_prefix = suffix_runs.common_prefix

    def spy_common_prefix(first, second, known):
        offsets.append(known)
        return original_common_prefix(first, second, known)

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(suffix_runs.merge([iter(run) for run in runs]))) == 320
    assert offsets[:7] == [0] * 7 and min(offsets[7:]) >= 50


@given(
    st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 25), st.integers(1, 3)
)
def test_each_window_has_one_anchor_determined_by_content(texts, length, skew_step):
    suffixes = anchored_suffixes(
        make_pieces(texts), length, crowded=range(0, 1 << 63, skew_step)
    )
    positions, anchor_by_window = [], {}
    for routing_key, (suffix, left_context, (doc_id, _, pos)) in suffixes:
        start = pos - len(left_context)
        assert texts[doc_id][start : pos + len(suffix)] == left_context + suffix
        for offset in range(start, pos + len(suffix) - length + 1):
            positions.append((doc_id, offset))
            anchor = routing_key, pos - offset
            assert (
                anchor_by_window.setdefault(
                    texts[doc_id][offset : offset + length], anchor
                )
                == anchor
            )
    expected = [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]
    assert sorted(positions) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(small_alphabet_bytes, max_size=9), st.integers(1, 14))
def test_tiered_merge_finds_exact_duplicate_spans(texts, length):
    rows = [
        {"settled": None} | row
        for piece in make_pieces(texts)
        for row in suffix_dedup._encode_runs(
            anchored_suffixes([piece], length, ()), buckets=1
        )
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_dedup, "_RUNS_AT_ONCE", 2)
        spans = [
            span for batch in suffix_dedup._merge_bucket(rows, length) for span in batch
        ]
    actual = {
        (doc_id, pos) for doc_id, _, start, end in spans for pos in range(start, end)
    }
    expected = brute_force(
        [(doc_id, text.decode()) for doc_id, text in enumerate(texts)], length
    )
    assert actual == {
        (i, pos) for i, _, runs, _ in expected for run in runs for pos in range(*run)
    }


def test_edge_case_rows_and_duplicates_at_length_threshold(spark, as_if_large):
    passage = prose(1, 100).encode("ascii", "ignore").decode()
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, f"A{passage[:199]}B"),
        (6, f"C{passage[:199]}D"),
        (7, f"E{passage[250:450]}F"),
        (8, f"{prose(2, 50)}G{passage[250:450]}"),
        (9, f"{prose(3, 60)}|{prose(4, 10)}|{prose(3, 60)}"),
        (10, "z" * 201),
        (11, "y" * 200),
        (12, prose(5, 80)),
        (12, prose(5, 80)),
        (12, prose(6, 80)),
        (None, "é" + prose(7, 70) + "日"),
        (None, "©" + prose(7, 70) + "本"),
        (13, prose(8, 30_000) + prose(9, 500) + "ab" * 40_000),
        (14, prose(9, 500)),
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_bytes=20_000)


def test_skew_from_shared_line_is_reduced_and_results_stay_exact(spark, monkeypatch):
    rng = random.Random(0)
    shared_line = prose(0, 29)
    padding = ("".join(rng.choices("ab", k=40)) for _ in range(1200))
    rows = [(i, f"{next(padding)}{shared_line}{next(padding)}") for i in range(600)]
    monkeypatch.setattr(suffix_dedup, "_PROBE_FRACTION", 0.5)
    texts_df = make_documents_df(spark, rows).select(*identity_columns(), text_bytes())
    skewed_keys = suffix_dedup._find_skewed_keys(texts_df, 200, bucket_bytes=1000)
    pieces = make_pieces(text.encode() for _, text in rows)

    def max_suffixes_per_key(hot_keys):
        distinct = {
            (key, *entry[:2]) for key, entry in anchored_suffixes(pieces, 200, hot_keys)
        }
        return max(Counter(key for key, *_ in distinct).values())

    assert max_suffixes_per_key(()) > 300 and max_suffixes_per_key(skewed_keys) < 80
    assert_matches_brute_force(spark, rows, 200)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_brute_force_on_sample_corpus(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(
            read_stored_rows(data_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(data_dir)).collect(), expected
    )
