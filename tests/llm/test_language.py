"""Test hypervectors against a reference, and predictions on held-out synthetic-language texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    prose,
    read_stored_rows,
    table,
    with_extra_columns,
)
from tillhouse.llm import hypervectors, language, queries

ALPHABETS = {"aa": "aaaeeklmnst", "bb": "eioouklmnrs", "cc": "абвгдежзик"}


def make_labelled_df(spark, rows):
    return with_extra_columns(table(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (prose(i, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(40)
    ]
    rows += [(None, "aa"), ("123", "digits"), (prose(0, 500, "xyz"), None)]
    return language.fit_profiles(make_labelled_df(spark, rows))


def reference_vector(text, dimensions):
    code_points = [ord(c.lower()[0]) if c.isalpha() else 0 for c in f" {text} "]
    trigrams = Counter(
        trigram
        for trigram in zip(code_points, code_points[1:], code_points[2:])
        if trigram[1]
    )
    total = np.zeros(dimensions)
    for trigram, count in trigrams.items():
        first, second, third = (
            hypervectors.letter_vector(p, dimensions, 0) for p in trigram
        )
        total += math.sqrt(count) * np.roll(first, 2) * np.roll(second, 1) * third
    return total


@settings(deadline=None)
@given(
    st.lists(st.text("abÉİ日 .1\U00020000", max_size=30), min_size=1),
    st.integers(1, 40),
)
def test_vectors_match_reference_for_any_chunk_size(texts, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hypervectors, "CHARACTERS_AT_ONCE", chunk_size)
        vectors = hypervectors.bundle(*hypervectors.count_trigrams(texts), 32, 0)
    assert np.allclose(
        vectors, [reference_vector(text, 32) for text in texts], atol=1e-4
    )


def test_vector_matches_reference_for_large_alphabet():
    text = prose(0, 400, "".join(map(chr, range(0x4E00, 0x5200))))
    (vector,) = hypervectors.bundle(*hypervectors.count_trigrams([text]), 32, 0)
    assert np.allclose(vector, reference_vector(text, 32), atol=1e-3)


def test_identifies_language_of_unseen_and_edge_case_texts(
    spark, as_if_large, profiles
):
    assert profiles.languages == list(ALPHABETS)
    cases = [
        (prose(100 + i, 12, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(50)
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3 = \U0001f600", "und"), cases[0]]
    cases += [(prose(1, 20, ALPHABETS["cc"]).upper(), "cc")]
    cases += [
        (prose(1, 100, ALPHABETS["aa"]) + prose(1, 60_000, ALPHABETS["bb"]), "bb")
    ]
    docs = make_documents_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    predictions_df = language.identify_languages(docs, profiles).select(
        "doc_id", "lang_pred", "score"
    )
    rows = sorted(predictions_df.collect())
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in rows
    )


def test_filter_drops_unknown_scripts_and_preserves_schema(spark, profiles):
    texts = [
        prose(7, 30, alphabet) for alphabet in [*ALPHABETS.values(), "αβγδεζηθ"]
    ] + [None, "42"]
    docs = make_documents_df(spark, list(enumerate(texts)))
    filtered_df = language.filter_by_language(docs, profiles)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2]
    assert [
        row.doc_id
        for row in language.filter_by_language(docs, profiles, ["bb"]).collect()
    ] == [1]


def test_language_is_undetermined_without_training_labels(spark):
    empty_profiles = language.fit_profiles(make_labelled_df(spark, []))
    docs = make_documents_df(spark, [(1, "words")])
    assert language.identify_languages(docs, empty_profiles).first().lang_pred == "und"
    assert language.filter_by_language(docs, empty_profiles).isEmpty()
    assert language.identify_languages(
        make_documents_df(spark, []), empty_profiles
    ).isEmpty()


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        language.fit_profiles(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.01"
    labels = dict(read_stored_rows(folder, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, str(folder)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
