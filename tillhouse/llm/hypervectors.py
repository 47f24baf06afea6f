"""Encode texts as hyperdimensional vectors (Joshi, Halseth and Kanerva, "Language Geometry using
Random Indexing", 2016).

Each letter has a random vector of +1 and -1. A trigram is encoded by binding: its letter vectors
are rotated by 2, 1 and 0 positions and multiplied. A text is encoded by bundling: its trigram
vectors are summed. Texts that share many trigrams have high cosine similarity, and all others are
nearly orthogonal.
"""

import sys
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

# Limits on the characters counted, and the trigram vectors held in memory, at one time.
CHARACTERS_AT_ONCE = 1 << 18
_TRIGRAM_BATCH_SIZE = 512

_LETTER_BITS = 21
_SEPARATOR_CODE = 0


def count_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in `texts` and a count matrix with one row per text.

    Letters are lowercased and all other characters become separators. One trigram is centered on
    each letter, with its three code points packed into an integer. A single text may be any length.
    """
    if len(texts) > 1 or len(texts[0]) <= CHARACTERS_AT_ONCE:
        return _count([f" {text} " for text in texts])
    text = f" {texts[0]} "
    trigrams = np.empty(0, np.int64)
    counts = np.empty(0)
    for start in range(0, len(text) - 2, CHARACTERS_AT_ONCE):
        chunk_trigrams, chunk_counts = _count(
            [text[start : start + CHARACTERS_AT_ONCE + 2]]
        )
        trigrams, inverse = np.unique(
            np.append(trigrams, chunk_trigrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts))
    return trigrams, counts.astype(np.int64)[np.newaxis]


def bundle(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row of `counts`.

    Each trigram is weighted by the square root of its count so that frequent ones do not dominate.
    """
    bundles = np.zeros((len(counts), dimensions), np.float32)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
        weights = np.sqrt(counts[:, batch_slice], dtype=np.float32)
        bundles += weights @ bind(trigrams[batch_slice], dimensions, seed).astype(
            np.float32
        )
    return bundles


def bind(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Encode each trigram as the elementwise product of its rotated letter vectors."""
    code_points = [
        trigrams >> _LETTER_BITS * shift & (1 << _LETTER_BITS) - 1 for shift in range(3)
    ]
    letters, inverse = np.unique(code_points, return_inverse=True)
    vectors = np.stack(
        [letter_vector(letter, dimensions, seed) for letter in letters.tolist()]
    )
    trigram_vectors = vectors[inverse[0]]
    for shift in (1, 2):
        trigram_vectors *= np.roll(vectors, shift, axis=1)[inverse[shift]]
    return trigram_vectors


@lru_cache(maxsize=1 << 14)
def letter_vector(code_point: int, dimensions: int, seed: int) -> np.ndarray:
    """Return a letter's random vector, seeded so that every task can generate it independently."""
    return np.random.default_rng([seed, code_point]).choice(
        np.array([-1, 1], np.int8), dimensions
    )


def _count(padded_texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = _lowercase_table()[
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), "<u4")
    ]
    alphabet, letter_ids = _number(code_points)
    alphabet_size = len(alphabet)
    center_is_letter = code_points[1:-1] != _SEPARATOR_CODE
    codes = (
        letter_ids[:-2] * alphabet_size + letter_ids[1:-1]
    ) * alphabet_size + letter_ids[2:]
    distinct, columns = _number(codes[center_is_letter])

    rows = np.repeat(np.arange(len(padded_texts)), [*map(len, padded_texts)])[1:-1][
        center_is_letter
    ]
    counts = np.bincount(
        rows * len(distinct) + columns, minlength=len(padded_texts) * len(distinct)
    )
    first, second, third = (
        alphabet[i] for i in np.unravel_index(distinct, (alphabet_size,) * 3)
    )
    trigrams = (first << _LETTER_BITS | second) << _LETTER_BITS | third
    return trigrams, counts.reshape(len(padded_texts), len(distinct))


def _number(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices, avoiding a sort if the values are small."""
    if values.max(initial=0) > sys.maxunicode:
        return np.unique(values, return_inverse=True)
    lookup = np.bincount(values)
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup[values]


@cache
def _lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps the rest to the separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SEPARATOR_CODE for c in characters),
        np.int64,
    )
