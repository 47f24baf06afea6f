"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.letter_runs import LetterRuns
from tillhouse.workers import worker_cache

TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXT_BYTES_AT_ONCE = 8 << 20
_WORDS_AT_ONCE = 10_000
_REMEMBERED_BYTES = 32 << 20
# Distinguishes tokenizers that drop whitespace from those that encode it or merge across it.
_WHITESPACE_PROBE = " It's a  test,\tof the\n\n1 2 words .\r\nin\x0bthe\x0cend "


def read_tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file from `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a word's token ids do not depend on its context. The encoder
    then tokenizes each word once and caches the result, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._runs = LetterRuns(self._tokenizer)
        self._words = pa.chunked_array([], pa.binary())
        self._narrow = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids = pa.chunked_array([], pa.list_(pa.from_numpy_dtype(self._narrow)))
        probe = pa.array([_WHITESPACE_PROBE])
        self._drops_spaces = np.array_equal(
            *self._text_by_text(probe), *self._word_by_word(probe)
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each string in `texts`, which must not contain nulls."""
        encode = self._word_by_word if self._drops_spaces else self._text_by_text
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_AT_ONCE
        for start, end in pairwise(
            [*np.unique(batch_ids, return_index=True)[1], len(texts)]
        ):
            yield from (ids.astype(TOKEN_ID_DTYPE) for ids in encode(texts[start:end]))
            # Arrow would otherwise hold its peak allocation for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    def _text_by_text(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            np.array(self._ids_of(text), self._narrow) for text in _decode_texts(texts)
        )

    def _word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary.cast(pa.binary())).take(words.indices)
        text_offsets = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return np.split(ids.values.to_numpy(), text_offsets[1:-1])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`. If the cache is full, evict all other words."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            in_use = pc.is_in(self._words, words)
            self._words, self._ids = self._words.filter(in_use), self._ids.filter(
                in_use
            )
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._ids.filter(positions.is_valid())
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )

        new_words = words.take(miss_indices)
        starts = range(0, len(new_words), _WORDS_AT_ONCE)
        batches = [
            self._tokenize(new_words.slice(start, _WORDS_AT_ONCE)) for start in starts
        ]
        new_ids = pa.chunked_array(batches, self._ids.type).combine_chunks()
        if batches:
            # Append a chunk to avoid copying the existing cache.
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        all_ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize each word, caching the suffix after its leading letters.

        Suffixes are mostly the same few punctuation marks.
        """
        encode_suffix = cache(self._ids_of)
        split_words = map(self._runs.split, _decode_texts(words))
        return pa.array(
            [ids + encode_suffix(suffix) for ids, suffix in split_words], self._ids.type
        )

    def _ids_of(self, text: str) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return encoding.ids


@worker_cache
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder that is reused by consecutive tokenization tasks on a Python worker."""
    return Encoder(definition)


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]
