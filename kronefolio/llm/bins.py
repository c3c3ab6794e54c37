"""Bin packing within a single task: best-fit decreasing, followed by an exchange-based local search.

The search increases the sum of squared bin loads (Loh, Golden and Wasil, 2008). Underfull bins are visited in
descending load order, and each takes an item from a less loaded bin in exchange for zero, one or two shorter items.
This concentrates free space and short items in the least loaded bins until those bins are empty.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement


class _BinSizeIndex:
    """Index of bin IDs by size, with an integer bitmask tracking the occupied sizes."""

    def __init__(self) -> None:
        self._bins = defaultdict(dict)
        self._occupied = 0

    def add(self, size: int, bin_id: int) -> None:
        self._bins[size][bin_id] = None
        self._occupied |= 1 << size

    def discard(self, size: int, bin_id: int) -> None:
        self._bins[size].pop(bin_id, None)
        if not self._bins[size]:
            self._occupied &= ~(1 << size)

    def pop(self, size: int) -> int:
        """Remove and return the most recently added bin ID for ``size``."""
        bin_id, _ = self._bins[size].popitem()
        self.discard(size, bin_id)
        return bin_id

    def largest_up_to(self, size: int) -> int:
        """Return the largest occupied size that is at most ``size``, or -1 if there is none."""
        return (self._occupied & ((2 << size) - 1)).bit_length() - 1

    def smallest_from(self, size: int) -> int | None:
        """Return the smallest occupied size that is at least ``size``, or None if there is none."""
        upper_bits = self._occupied >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's indices into ``lengths``, fullest bin first. Lengths must be between 1 and ``capacity``."""
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    bins = improve(best_fit_decreasing(lengths, capacity), capacity)
    return [
        [indices_by_length[length].pop() for length in sorted(items, reverse=True)]
        for items in bins
    ]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the bin where it leaves the least free space."""
    bins, by_free_space = [], _BinSizeIndex()
    for length in sorted(lengths, reverse=True):
        if free_space := by_free_space.smallest_from(length):
            bin_id = by_free_space.pop(free_space)
        else:
            bin_id, free_space = len(bins), capacity
            bins.append([])
        bins[bin_id].append(length)
        by_free_space.add(free_space - length, bin_id)
    return bins


def improve(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange items between bins until convergence and return the non-empty bins, fullest first."""
    while True:
        bins = sorted(filter(None, bins), key=sum, reverse=True)
        if not _sweep([items for items in bins if sum(items) < capacity], capacity):
            return bins


def _sweep(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin from later bins and return whether anything changed.

    A donor is never fuller than the receiving bin, so every exchange increases the sum of squared loads.
    """
    donors, changed = _BinSizeIndex(), False
    for bin_id, items in enumerate(bins):
        for length in items:
            donors.add(length, bin_id)
    for bin_id, items in enumerate(bins):
        for length in items:
            donors.discard(length, bin_id)
        while exchange := _best_exchange(items, capacity - sum(items), donors):
            outgoing, incoming = exchange
            donor_id = donors.pop(incoming)
            bins[donor_id].remove(incoming)
            if incoming in bins[donor_id]:
                donors.add(incoming, donor_id)
            items.append(incoming)
            for length in outgoing:
                items.remove(length)
                bins[donor_id].append(length)
                donors.add(length, donor_id)
            changed = True
    return changed


def _best_exchange(
    items: list[int], free_space: int, donors: _BinSizeIndex
) -> tuple[tuple[int, ...], int] | None:
    best, best_gain = None, 0
    for outgoing in _exchange_candidates(items):
        if best_gain == free_space:
            break
        incoming = donors.largest_up_to(sum(outgoing) + free_space)
        if incoming - sum(outgoing) > best_gain:
            best = (outgoing, incoming)
            best_gain = incoming - sum(outgoing)
    return best


def _exchange_candidates(items: list[int]) -> Iterator[tuple[int, ...]]:
    """Yield distinct combinations of zero, one or two lengths. Their count is roughly bounded by the bin capacity."""
    yield ()
    counts = Counter(items)
    yield from ((length,) for length in counts)
    yield from (
        (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    )
