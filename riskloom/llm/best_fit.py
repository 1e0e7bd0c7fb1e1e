"""Best-fit decreasing bin packing over a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space, so ranges of items are
assigned to ranges of bins in bulk. The result matches item-by-item packing, but time and memory
depend only on the capacity: each length adds at most four bin ranges, and a range's free space at
least halves each time it is filled.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns items of one length, ranked in ``[first_rank, end_rank)``, to consecutive bins."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Bin ranges grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a bin range with the least free space that fits ``length``, in O(log capacity)."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``histogram[length]`` items of each length, longest first, into the best-fit bins."""
    open_bins, num_bins = OpenBins(capacity), 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(num_bins, num_bins + remaining),
            )
            # A bin that receives an item remains the best fit as long as another item fits.
            per_bin = min(free_space // length, remaining)
            filled = bins[: remaining // per_bin]
            end_rank = rank + per_bin * len(filled)
            yield Placement(
                length, rank, end_rank, filled.start, per_bin, capacity - free_space
            )
            if best_fit:
                open_bins.add(free_space, bins[len(filled) :])
            open_bins.add(free_space - per_bin * length, filled)
            rank = end_rank
            num_bins = max(num_bins, filled.stop)
