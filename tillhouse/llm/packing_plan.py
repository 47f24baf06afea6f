"""Plan sequence packing using only the histogram of piece lengths.

Implements the non-negative least squares (NNLS) packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Lengths are rounded up into size classes, every
combination of a few classes that fills a window is enumerated, and repeat counts are fitted to the
histogram and rounded. The remaining pieces are packed with best-fit decreasing.

Sequences with the same layout are tracked as a single id range, so the running time and plan size
are bounded by the window size, regardless of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class Slot(NamedTuple):
    """Placement of `pieces` pieces of one `length`: `each` per sequence, contiguous from `offset`.

    `first_position` is the 1-based rank of the first piece when all pieces are sorted by length.
    """

    length: int
    first_position: int
    pieces: int
    each: int
    first_sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """`count` sequences with consecutive ids and the same remaining capacity (`room`)."""

    room: int
    first: int
    count: int


def plan_slots(
    histogram: Mapping[int, int], window: int, depth: int = 3, classes: int = 256
) -> list[Slot]:
    """Assign every piece to a slot. `histogram` maps each length (1 to `window`) to a piece count.

    A combination has up to `depth` pieces, and lengths are binned into at most `classes` classes.
    """
    bin_width = -(-window // classes)
    capacity = window // bin_width
    class_lengths = defaultdict(list)
    for length in sorted(histogram):
        class_lengths[min(-(-length // bin_width), capacity)].append(length)

    layout = _Layout(histogram, window)
    demand = np.array(
        [layout.waiting_among(class_lengths[size]) for size in range(capacity + 1)]
    )
    combinations = np.array(list(iter_size_combinations(capacity, depth, capacity)))
    for combination, repeats in zip(*fit_repeats(combinations, demand)):
        required = Counter(size for size in combination.tolist() if size)
        available = (
            layout.waiting_among(class_lengths[size]) // n
            for size, n in required.items()
        )
        count = min(round(repeats), *available)
        layout.repeat([class_lengths[size] for size in required.elements()], count)
    layout.fit_the_rest()
    return layout.slots


def iter_size_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield each split of `capacity` into `depth` descending sizes <= `max_size` (0 = no piece)."""
    if depth == 0:
        yield ()
        return
    for size in range(min(capacity, max_size), -(-capacity // depth) - 1, -1):
        for rest in iter_size_combinations(capacity - size, depth - 1, size):
            yield size, *rest


def fit_repeats(
    combinations: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combinations and positive repeat counts that best fit the per-size `demand`.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are
    sizes, so rounding the repeat counts introduces little error.
    """
    scale = max(1, demand.max())
    target = demand / scale
    selected = np.empty(0, int)
    repeats = np.empty(0)
    usage = np.empty((0, len(demand)))
    for _ in range(10 * len(demand)):
        gains = (target - repeats @ usage)[combinations].sum(axis=1)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE:
            break
        size_counts = np.bincount(
            combinations[best], combinations[best] > 0, len(demand)
        )
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        usage = np.vstack([usage, size_counts])
        while (
            (solution := np.linalg.solve(usage @ usage.T, usage @ target)) < 0
        ).any():
            # Step towards the unconstrained solution until a repeat count reaches zero.
            negative = np.flatnonzero(solution < 0)
            step_sizes = repeats[negative] / (repeats[negative] - solution[negative])
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            usage = usage[keep_mask]
        repeats = solution
    return combinations[selected], repeats * scale


class _Layout:
    """Packing state: assigned slots, unassigned pieces, and sequences with remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], window: int):
        self.slots: list[Slot] = []
        self._window = window
        self._waiting = dict(sorted(histogram.items()))
        self._last_position = dict(
            zip(self._waiting, accumulate(self._waiting.values()))
        )
        self._by_room: list[_SequenceRange] = []
        self._opened = 0

    def waiting_among(self, lengths: list[int]) -> int:
        return sum(self._waiting[length] for length in lengths)

    def repeat(self, combination: list[list[int]], count: int) -> None:
        """Allocate `count` sequences, each with one piece per size class in `combination`."""
        assigned = [self._open(count)] if count else []
        for lengths in combination:
            pending, assigned = assigned, []
            for sequences in pending:
                while sequences.count:
                    length = max(length for length in lengths if self._waiting[length])
                    filled, sequences = self._put(sequences, length, 1)
                    assigned.append(filled)
        self._by_room += assigned

    def fit_the_rest(self) -> None:
        """Pack the remaining pieces using best-fit decreasing."""
        self._by_room.sort()
        for length in reversed(self._waiting):
            while remaining := self._waiting[length]:
                index = bisect_left(self._by_room, (length,))
                if index < len(self._by_room):
                    sequences = self._by_room.pop(index)
                else:
                    sequences = self._open(
                        max(1, remaining // (self._window // length))
                    )
                for part in self._put(
                    sequences, length, min(remaining, sequences.room // length)
                ):
                    if part.count:
                        insort(self._by_room, part)

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._window, self._opened - count, count)

    def _put(
        self, sequences: _SequenceRange, length: int, per_seq: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add `per_seq` pieces to as many sequences as possible; return (updated, unchanged)."""
        room, first, count = sequences
        filled = min(count, self._waiting[length] // per_seq)
        position = self._last_position[length] - self._waiting[length] + 1
        self.slots.append(
            Slot(
                length, position, filled * per_seq, per_seq, first, self._window - room
            )
        )
        self._waiting[length] -= filled * per_seq
        return (
            _SequenceRange(room - per_seq * length, first, filled),
            _SequenceRange(room, first + filled, count - filled),
        )
