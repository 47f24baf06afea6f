"""Front coding and loser-tree k-way merging of sorted suffix runs.

Each entry stores the length of its longest common prefix (LCP) with the previous entry. Front
coding omits those bytes from the shuffle, and the merge never compares them again (Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting", 2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

# A document's identity and a byte offset in it.
Origin = tuple[int, int, int]
# A suffix, its left context (the bytes immediately before it), and its origin.
Suffix = tuple[bytes, bytes, Origin]
# A run entry: the LCP length with the previous suffix, followed by the `Suffix` fields.
Entry = tuple[int, bytes, bytes, Origin]

_FIELD_DTYPE = np.dtype("<i8")
_FIELDS_PER_ENTRY = 6
_EXHAUSTED = (-1, b"", b"", None)


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming their first `known` bytes match."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    diff_bits = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def sort_run(suffixes: Iterable[Suffix]) -> Iterator[Entry]:
    """Sort suffixes into a run, annotating each with its LCP length."""
    previous = b""
    for suffix, context, origin in sorted(suffixes):
        yield common_prefix(previous, suffix), suffix, context, origin
        previous = suffix


def encode(run: Iterable[Entry]) -> bytes:
    """Front-code and compress a non-empty run."""
    lcps, suffixes, contexts, origins = zip(*run)
    tails = [suffix[lcp:] for lcp, suffix in zip(lcps, suffixes)]
    fields = np.array(
        [lcps, [*map(len, contexts)], [*map(len, tails)], *zip(*origins)], _FIELD_DTYPE
    )
    header = [len(tails).to_bytes(_FIELD_DTYPE.itemsize), fields.tobytes()]
    return zstandard.compress(b"".join(chain(header, *zip(contexts, tails))))


def decode(encoded: bytes) -> Iterator[Entry]:
    """Yield the entries of a run serialized by `encode`."""
    data = zstandard.decompress(encoded)
    count = int.from_bytes(data[: _FIELD_DTYPE.itemsize])
    fields = np.frombuffer(
        data, _FIELD_DTYPE, _FIELDS_PER_ENTRY * count, _FIELD_DTYPE.itemsize
    )
    lcps, context_lens, tail_lens, *origin_cols = fields.reshape(-1, count).tolist()
    suffix = b""
    end = _FIELD_DTYPE.itemsize + fields.nbytes
    for lcp, context_len, tail_len, origin in zip(
        lcps, context_lens, tail_lens, zip(*origin_cols)
    ):
        start = end
        tail_start = end + context_len
        end = end + context_len + tail_len
        suffix = suffix[:lcp] + data[tail_start:end]
        yield lcp, suffix, data[start:tail_start], origin


def merge(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one using an LCP-aware loser tree.

    Each node stores the losing run and the LCP length between its head and the winner. Along the
    path of the last output, these lengths are all relative to that output. The head with the longer
    LCP sorts first, so bytes are compared only on a tie, and only past the common prefix.
    """
    num_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs

    def break_tie(node: int, run: int, known: int) -> int:
        """Break an LCP tie between `run` and the loser at `node`, and return the winner."""
        other = losers[node]
        run_suffix = heads[run][1]
        other_suffix = heads[other][1]
        offset = loser_lcps[node] = common_prefix(run_suffix, other_suffix, known)
        if run_suffix[offset : offset + 1] <= other_suffix[offset : offset + 1]:
            return run
        losers[node] = run
        return other

    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        run, other = sorted(
            winners[2 * node : 2 * node + 2], key=lambda i: -heads[i][0]
        )
        losers[node], loser_lcps[node] = other, heads[other][0]
        winners[node] = run if heads[other] is _EXHAUSTED else break_tie(node, run, 0)

    run, lcp = (winners[1], heads[winners[1]][0]) if runs else (0, -1)
    while lcp >= 0:
        _, suffix, context, origin = heads[run]
        yield lcp, suffix, context, origin
        heads[run] = next(runs[run], _EXHAUSTED)
        lcp, node = heads[run][0], (num_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], run = run, losers[node]
                loser_lcps[node], lcp = lcp, other_lcp
            elif other_lcp == lcp >= 0:
                run = break_tie(node, run, lcp)
            node >>= 1
