"""Random projection signatures and candidate pair generation for vector similarity search.

A signature holds the sign bits of 256 random projections, and each pass sorts the signatures by a
random sample of those bits (Charikar, 2002). The first pass in which a pair shares a key prefix
can be derived from the two signatures alone, so tasks need no coordination.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Sort key bits after the prefix. They order the vectors that share a prefix.
TRAILING_SIGNS = 16

_BITS = 256
_NEVER = -1
_ROW_BATCH_SIZE = 128
# Fraction of the miss rate budgeted for prefiltering pairs by signature Hamming distance.
_SCREENING_FRACTION = 0.1


@dataclass(frozen=True)
class SearchConfig:
    """Pairs match at cosine similarity >= `threshold`. A pair at the threshold is missed with
    probability at most `miss_rate`, closer pairs far less often. `block` bounds task memory.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-4
    window: int = 256
    block: int = 4096
    seed: int = 0

    def leading_signs(self, num_vectors: int) -> int:
        """Return the prefix length that splits evenly spread vectors into about one window each."""
        return max(1, math.ceil(math.log2(max(1, num_vectors) / self.window)))

    def max_distance(self) -> int:
        """Return the largest signature Hamming distance at which vectors are still compared."""
        tail_probs = np.cumsum(self._distance_chances()[::-1])[::-1]
        return int(
            np.flatnonzero(tail_probs > self.miss_rate * _SCREENING_FRACTION)[-1]
        )

    def passes(self, prefix_bits: int) -> int:
        """Return the number of passes needed to meet the miss rate at this prefix length."""
        distances = np.arange(_BITS + 1)
        pmf = self._distance_chances()
        collision_probs = np.where(
            distances <= self.max_distance(), (1 - distances / _BITS) ** prefix_bits, 0
        )

        def meets_miss_rate(num_passes: int) -> bool:
            return pmf @ (1 - collision_probs) ** num_passes <= self.miss_rate

        return bisect_left(range(1 << 31), True, lo=1, key=meets_miss_rate)

    def _distance_chances(self) -> np.ndarray:
        """Return the binomial PMF of the Hamming distance for a pair at the threshold."""
        p = math.acos(self.threshold) / math.pi
        pmf = (
            math.comb(_BITS, n) * p**n * (1 - p) ** (_BITS - n)
            for n in range(_BITS + 1)
        )
        return np.fromiter(pmf, float)


class SearchPasses:
    """Search passes sized for at most `num_vectors` vectors that can match each other."""

    def __init__(self, config: SearchConfig, num_vectors: int):
        self.search = config
        self._max_distance = config.max_distance()
        prefix_bits = config.leading_signs(num_vectors)
        shape = (config.passes(prefix_bits), prefix_bits + TRAILING_SIGNS)
        self._drawn = np.random.default_rng([config.seed, 0]).integers(
            _BITS, size=shape
        )
        is_prefix_bit = np.zeros((len(self._drawn), _BITS), bool)
        np.put_along_axis(is_prefix_bit, self._drawn[:, :prefix_bits], True, axis=1)
        self._leading_masks = np.packbits(is_prefix_bit, axis=1).view(np.uint64)

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bit-packed signatures, one row of bytes per vector."""
        rng = np.random.default_rng([self.search.seed, 1])
        return np.packbits(
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], _BITS)) > 0,
            axis=1,
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the sampled bits into an integer sort key for each signature and pass."""
        bits = np.unpackbits(signatures, axis=1)
        place_values = 1 << np.arange(self._drawn.shape[1])[::-1]
        return np.stack(
            [bits[:, sampled] @ place_values for sampled in self._drawn], axis=1
        )

    def window_ends(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return each key's exclusive window end, extended past all keys with the same prefix."""
        prefixes = sorted_keys >> TRAILING_SIGNS
        min_ends = np.minimum(
            np.arange(len(prefixes)) + 1 + self.search.window, len(prefixes)
        )
        return np.maximum(min_ends, np.searchsorted(prefixes, prefixes, "right"))

    def candidates(
        self,
        pass_index: int,
        signatures: np.ndarray,
        ends: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of index pairs of similar signatures within a window, with `is_stray`.

        Only rows whose `sides` sum to 0 are paired. A pair is emitted by the first pass in which
        its prefixes match. If they never match, `is_stray` is set and any pass may emit the pair.
        """
        signs = 2 * np.unpackbits(signatures, axis=1).astype(np.float32) - 1
        words = signatures.view(np.uint64)
        for start in range(0, len(signs), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            similarity = signs[rows] @ signs[start : ends[rows].max()].T
            left, right = np.add(
                np.nonzero(similarity >= _BITS - 2 * self._max_distance), start
            )
            is_candidate = (
                (left < right) & (right < ends[left]) & (sides[left] == -sides[right])
            )
            left = left[is_candidate]
            right = right[is_candidate]
            first_pass = self._first_agreement(words[left] ^ words[right])
            if (
                should_emit := (first_pass == pass_index) | (first_pass == _NEVER)
            ).any():
                yield left[should_emit], right[should_emit], first_pass[
                    should_emit
                ] == _NEVER

    def _first_agreement(self, diff_bits: np.ndarray) -> np.ndarray:
        first_pass = np.full(len(diff_bits), _NEVER)
        pending = np.arange(len(diff_bits))
        for pass_index, mask in enumerate(self._leading_masks):
            if not len(pending):
                break
            differs = (diff_bits[pending] & mask).any(axis=1)
            first_pass[pending[~differs]] = pass_index
            pending = pending[differs]
        return first_pass
