"""Test packing plan invariants, and packed sequences against per-document tokenization."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, prose, read_stored_rows
from tillhouse.llm import packing, queries, tokens
from tillhouse.llm.packing_plan import iter_size_combinations, fit_repeats, plan_slots
from tillhouse.llm.tokens import Encoder, read_tokenizer_json

EDGE_CASE_FRAGMENTS = [
    *"aZ^Σİß' .,1\t\n\r\x0b\x1c\x85\u00a0\u0301\u2028\U0001f600日",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_json(queries.TOKENIZER)


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_placements(placements, window):
    """Assert that `(sequence, offset, length)` placements are contiguous and fit in `window`.

    Return the number of sequences.
    """
    end_offsets = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert (
        list(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values(), default=0) <= window
    )
    return len(end_offsets)


def count_packed_sequences(histogram, window, **options):
    lengths = [None, *sorted(Counter(histogram).elements())]
    placements = []
    for slot in plan_slots(histogram, window, **options):
        for piece_index in range(slot.pieces):
            assert lengths[slot.first_position + piece_index] == slot.length
            lengths[slot.first_position + piece_index] = None
            sequence, preceding_pieces = divmod(piece_index, slot.each)
            offset = slot.offset + preceding_pieces * slot.length
            placements.append((slot.first_sequence + sequence, offset, slot.length))
    assert not any(lengths)
    return assert_contiguous_placements(placements, window)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_TEXT_BYTES_AT_ONCE", 40)
    monkeypatch.setattr(tokens, "_WORDS_AT_ONCE", 3)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    encoder = Encoder(read_tokenizer_json(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_json(name))

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)))
    def check_ids_match(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [ids.tolist() for ids in encoded] == [
            token_ids(tokenizer, text) for text in texts
        ]

    check_ids_match()


def test_enumerates_size_combinations_for_small_window():
    assert list(iter_size_combinations(5, 3, 5)) == [
        (5, 0, 0),
        (4, 1, 0),
        (3, 2, 0),
        (3, 1, 1),
        (2, 2, 1),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=24))
def test_fit_repeats_finds_least_squares_optimum(counts):
    demand = np.array([0, *counts])
    combinations = np.array(list(iter_size_combinations(len(counts), 3, len(counts))))
    selected, repeats = fit_repeats(combinations, demand)
    residual = demand - np.bincount(
        selected.ravel(), np.repeat(repeats, 3), len(demand)
    )
    residual[0] = 0
    assert (repeats >= 0).all()
    assert residual[combinations].sum(axis=1).max() < 1e-4
    assert np.abs(residual[selected].sum(axis=1)).max(initial=0) < 1e-4


@settings(deadline=None)
@given(st.data(), st.integers(1, 70), st.integers(1, 20), st.integers(1, 4))
def test_each_piece_is_placed_exactly_once(data, window, classes, depth):
    histogram = data.draw(st.dictionaries(st.integers(1, window), st.integers(1, 60)))
    count_packed_sequences(histogram, window, classes=classes, depth=depth)


def test_finds_perfect_packing_missed_by_best_fit():
    assert count_packed_sequences({4: 100, 3: 200}, 10) == 100


@pytest.mark.parametrize("typical", [30, 700, 1500])
def test_padding_overhead_is_low_for_short_and_long_documents(typical):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 1, 50_000).astype(int)
        % 4096
        + 1
    )
    assert (
        count_packed_sequences(Counter(lengths.tolist()), 4096)
        < 1.01 * lengths.sum() / 4096
    )


def test_packed_sequences_preserve_all_document_tokens(spark, as_if_large, definition):
    rows = [(i, prose(i, i % 25)) for i in range(150)]
    rows += [
        (200, None),
        (201, " "),
        (202, "a " * 63),
        (203, "a " * 64),
        (204, prose(0, 50_000)),
    ]
    rows += [(205, "twice"), (205, "twice"), (None, "no id")]
    packed = packing.pack_documents(
        make_documents_df(spark, rows), definition, 2, 64, pad_id=-1
    ).collect()

    pieces, placements = [], []
    for sequence in packed:
        num_tokens = sum(piece.length for piece in sequence.pieces)
        assert sequence.input_ids[num_tokens:] == [-1] * (64 - num_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            pieces.append(
                (doc_id, start, tuple(sequence.input_ids[offset : offset + length]))
            )
            placements.append((sequence.sequence_id, offset, length))
    assert_contiguous_placements(placements, 64)
    tokenizer = Tokenizer.from_str(definition)
    encoded = [(doc_id, (*token_ids(tokenizer, text), 2)) for doc_id, text in rows]
    expected = [
        (i, start, ids[start : start + 64])
        for i, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert Counter(pieces) == Counter(expected)


def test_handles_empty_input(spark, definition):
    assert packing.pack_documents(make_documents_df(spark, []), definition, 2).isEmpty()


def test_query_packs_sample_data_densely_without_losing_tokens(
    spark, sample_data, definition
):
    folder = sample_data / "sf0.01"
    pieces = queries.packed_pieces(spark, str(folder)).collect()
    num_sequences = assert_contiguous_placements(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 4096
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * num_sequences

    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    tokenizer = Tokenizer.from_str(definition)
    for doc_id, text in read_stored_rows(folder, "documents", "doc_id", "text"):
        ids = np.array([*token_ids(tokenizer, text), 2], "<u4")
        start = 0
        for piece in pieces_by_doc.pop(doc_id):
            assert (piece.start, piece.doc_tokens) == (start, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[start : start + piece.length].tobytes()
            )
            start += piece.length
        assert start == len(ids)
    assert not pieces_by_doc
