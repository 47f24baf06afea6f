"""Select suffixes for a sparse suffix array that covers every repeat of a given length.

Each window of that length is anchored at its minimizer: the position of the k-mer with the lowest
hash in the window (Roberts et al., 2004). Identical windows have their anchors at the same offset,
so their anchored suffixes share a prefix and sort together. Adjacent windows usually share an
anchor, which leaves about one suffix in 85 for 200-byte windows.
"""

from collections.abc import Container, Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.suffix_runs import Origin, Suffix

Piece = tuple[bytes, Origin]

# Small enough for each step's arrays to fit in the CPU cache.
_BATCH_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Anchor prefix length as a fraction of the window size, for each successive attempt.
_PREFIX_FRACTIONS = (0.16, 0.64, 0.92, 1.0)


def prefix_lengths(window_size: int) -> list[int]:
    """Return the anchor prefix lengths in ascending order, up to `window_size`."""
    return sorted(
        {max(1, round(fraction * window_size)) for fraction in _PREFIX_FRACTIONS}
    )


def anchored_suffixes(
    texts: Iterable[Piece], window_size: int, crowded: Container[int]
) -> Iterator[tuple[int, Suffix]]:
    """Yield `(routing_key, suffix)` for each anchor. The key is a hash of the anchor prefix.

    Each suffix and its preceding bytes are trimmed to the windows that share its anchor, so every
    window of every text appears in exactly one result. Windows with a hot key (one in `crowded`)
    are re-anchored with a longer prefix, which spreads them over many keys while keeping identical
    windows together.
    """
    prefix_sizes = prefix_lengths(window_size)
    chunks, batch_bytes = [], 0
    for text, (id_key, text_hash, offset) in texts:
        for start in range(0, len(text) - window_size + 1, _BATCH_BYTES):
            chunk = text[start : start + _BATCH_BYTES + window_size - 1]
            chunks.append((chunk, (id_key, text_hash, offset + start)))
            batch_bytes += len(chunk)
            if batch_bytes >= _BATCH_BYTES:
                yield from _anchor_pieces(chunks, window_size, prefix_sizes, crowded)
                chunks, batch_bytes = [], 0
    if chunks:
        yield from _anchor_pieces(chunks, window_size, prefix_sizes, crowded)


def _anchor_pieces(
    chunks: list[Piece],
    window_size: int,
    prefix_sizes: list[int],
    crowded: Container[int],
) -> Iterator[tuple[int, Suffix]]:
    prefix_size, *remaining_sizes = prefix_sizes
    data = b"".join(text for text, _ in chunks)
    bounds = np.cumsum([0, *(len(text) for text, _ in chunks)])
    anchors = _minimizers(data, prefix_size, window_size)

    is_span_start = np.append(True, anchors[1:] != anchors[:-1])
    is_span_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_span_start)
    chunk_ids = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)) + window_size - 1, bounds[chunk_ids + 1]
    )
    spans = np.stack(
        [starts, anchors[starts], ends, chunk_ids, bounds[chunk_ids]], axis=1
    )

    retry_chunks = []
    for start, anchor, end, chunk_id, chunk_start in spans[
        ends - starts >= window_size
    ].tolist():
        id_key, text_hash, offset = chunks[chunk_id][1]
        routing_key = xxh3_64_intdigest(data[anchor : anchor + prefix_size]) >> 1
        if remaining_sizes and routing_key in crowded:
            retry_chunks.append(
                (data[start:end], (id_key, text_hash, offset + start - chunk_start))
            )
        else:
            origin = (id_key, text_hash, offset + anchor - chunk_start)
            yield routing_key, (data[anchor:end], data[start:anchor], origin)
    if retry_chunks:
        yield from _anchor_pieces(retry_chunks, window_size, remaining_sizes, crowded)


def _minimizers(data: bytes, prefix_size: int, window_size: int) -> np.ndarray:
    """Return the offset of each window's leftmost lowest-hash substring of `prefix_size` bytes."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for step in _doubling_steps(prefix_size):
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> 15
    packed_keys = (hashes * _HASH_MULTIPLIER).astype(np.int64) << 31 | np.arange(
        len(hashes)
    )
    for step in _doubling_steps(window_size - prefix_size + 1):
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
    return packed_keys & (1 << 31) - 1


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one position to `width`."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
