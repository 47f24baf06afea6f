"""Test the leading-letter fast path against full tokenization for several tokenizer variants."""

from string import punctuation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Regex, Tokenizer, normalizers, pre_tokenizers

from tillhouse.llm import queries
from tillhouse.llm.letter_runs import LetterRuns
from tillhouse.llm.tokens import read_tokenizer_json

WORD_FRAGMENTS = [
    *"abZéÖßİΣςЖǅŉ1_\u0301\u0338\u00a0日",
    *punctuation,
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
]

TOKENIZER_VARIANTS = {
    "as published": {},
    "accents stripped": {
        "normalizer": normalizers.BertNormalizer(),
        "pre_tokenizer": pre_tokenizers.BertPreTokenizer(),
    },
    "marks stay on words": {"pre_tokenizer": pre_tokenizers.WhitespaceSplit()},
    "underscores are letters": {"pre_tokenizer": pre_tokenizers.Whitespace()},
    "words get a prefix": {"pre_tokenizer": pre_tokenizers.Metaspace()},
    "short pieces": {
        "pre_tokenizer": pre_tokenizers.Split(Regex(r"\p{L}{1,5}"), "isolated")
    },
    "capitals start a piece": {
        "normalizer": normalizers.NFKC(),
        "pre_tokenizer": pre_tokenizers.Split(Regex(r"\p{Lu}?\p{Ll}+|."), "isolated"),
    },
}


@pytest.fixture
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json(queries.TOKENIZER))


def assert_same_ids(tokenizer, letter_runs, word):
    prefix_ids, suffix = letter_runs.split(word)
    expected_ids, suffix_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in (word, suffix)
    )
    assert prefix_ids + suffix_ids == expected_ids


@pytest.mark.parametrize("kind", TOKENIZER_VARIANTS)
def test_fast_path_preserves_token_ids(tokenizer, kind):
    for name, component in TOKENIZER_VARIANTS[kind].items():
        setattr(tokenizer, name, component)
    letter_runs = LetterRuns(tokenizer)

    @settings(max_examples=300, deadline=None)
    @given(
        st.sampled_from(["", "a", "Überall"]), st.lists(st.sampled_from(WORD_FRAGMENTS))
    )
    def check_ids_match(prefix, fragments):
        assert_same_ids(tokenizer, letter_runs, prefix + "".join(fragments))

    check_ids_match()


def test_fast_path_matches_tokenizer_for_european_scripts(tokenizer):
    letter_runs = LetterRuns(tokenizer)
    for character in map(chr, range(0x600)):
        for word in (
            character,
            f"the{character}",
            f"{character}ing",
            f"é{character}{character}.",
        ):
            assert_same_ids(tokenizer, letter_runs, word)


def test_split_returns_suffix_for_full_tokenizer(tokenizer):
    expected_suffixes = {
        "Größe": "",
        "слово,": ",",
        "a.b": ".b",
        "it's": "it's",
        "a1": "a1",
        "日本": "日本",
    }
    letter_runs = LetterRuns(tokenizer)
    assert {
        word: letter_runs.split(word)[1] for word in expected_suffixes
    } == expected_suffixes


@pytest.mark.parametrize(
    "added", [AddedToken("zqz"), AddedToken("#zqz", single_word=True)]
)
def test_added_token_conflicting_with_letter_run_disables_fast_path(tokenizer, added):
    tokenizer.add_tokens([added])
    assert LetterRuns(tokenizer).split("azqza#zqz") == ([], "azqza#zqz")
