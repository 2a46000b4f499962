"""Bin packing by bin completion: a branch-and-bound search that fills one whole bin at each level.

Each bin starts with the largest remaining item. The search branches on the bin's undominated completions, in order of
increasing waste. A branch is pruned when its accumulated waste rules out improving on the best known solution, which
is initialized with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, islice

Bin = list[int]


def _mask_up_to(limit: int) -> int:
    """Return a bitmask with bits 0 through `limit` set."""
    return (2 << limit) - 1


def _iter_set_bits(bits: int) -> Iterator[int]:
    """Yield the positions of the set bits in descending order."""
    while bits:
        highest_bit = bits.bit_length() - 1
        yield highest_bit
        bits ^= 1 << highest_bit


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin with the least free space that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total item size plus unavoidable waste in bins with large items."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carry += small_sizes.pop()
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _PackingState:
    """Search state: the unpacked items (counts per size and a bitset of sizes) and the remaining step budget."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int):
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.steps = steps
        self.change(sizes, 1)

    def change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            self.present = (
                self.present | 1 << size
                if self.counts[size]
                else self.present & ~(1 << size)
            )

    def items(self) -> list[int]:
        return [
            size
            for size in _iter_set_bits(self.present)
            for _ in range(self.counts[size])
        ]

    def fillings(self, free_space: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions that leave at most `max_waste` of `free_space` unused, least waste first."""
        feasible_sizes = self.present & _mask_up_to(free_space)
        if feasible_sizes >> free_space:
            yield [free_space]
            return
        # Try the most balanced pairs first, to save small items for gaps that only they can fill.
        for smaller_size in _iter_set_bits(
            feasible_sizes & _mask_up_to(free_space // 2)
        ):
            if self.counts[free_space - smaller_size] > (
                2 * smaller_size == free_space
            ):
                yield [free_space - smaller_size, smaller_size]
        # For each size, record the subset sums of smaller items. Stop early once all remaining sums are reachable.
        subset_sums, smaller_sums = 1, defaultdict(lambda: subset_sums)
        for size in compress(range(free_space + 1), self.counts):
            if subset_sums >> size == _mask_up_to(free_space - size):
                break
            smaller_sums[size] = subset_sums
            for _ in range(min(self.counts[size], free_space // size)):
                subset_sums |= subset_sums << size
            subset_sums &= _mask_up_to(free_space)
        self.steps -= len(smaller_sums) // 4
        for total in _iter_set_bits(subset_sums):
            if free_space - total > max_waste:
                return
            for completion in self._adding_up(total, feasible_sizes, smaller_sums):
                if not (
                    total == free_space
                    and len(completion) == 2
                    or self._is_dominated(completion, free_space - total)
                ):
                    yield completion

    def _adding_up(
        self, target: int, sizes: int, smaller_sums: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield item subsets with the given sizes that sum to `target`. `smaller_sums` prunes infeasible branches."""
        if not target:
            yield []
        for size in _iter_set_bits(sizes & _mask_up_to(target)):
            self.steps -= 1
            if self.steps <= 0:
                return
            for count in range(min(self.counts[size], target // size), 0, -1):
                if smaller_sums[size] >> (remainder := target - count * size) & 1:
                    for subset in self._adding_up(
                        remainder, sizes & _mask_up_to(size - 1), smaller_sums
                    ):
                        yield [size] * count + subset

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added, or replace one smaller item or several of no larger total."""
        excluded_sizes = self.present
        included_sizes = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (multi_item_sums | included_sizes) << size
            included_sizes |= 1 << size
        self.steps -= len(completion) + multi_item_sums.bit_count()
        for size in _iter_set_bits(included_sizes):
            if completion.count(size) == self.counts[size]:
                excluded_sizes ^= 1 << size
        return any(
            excluded_sizes >> freed & _mask_up_to(waste)
            for freed in _iter_set_bits(multi_item_sums | 1)
        ) or any(
            excluded_sizes >> freed & _mask_up_to(waste) - 1
            for freed in _iter_set_bits(included_sizes)
        )


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to `capacity` into bins. The result is optimal unless the search exhausts `max_steps`.

    Regardless of the step budget, every item is packed using no more bins than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    state = _PackingState(sizes, capacity, max_steps)
    path: list[Bin] = []
    # `attempts` counts the completions tried for each bin on the search path and for the next bin.
    attempts, total_waste, max_depth = [0], 0, 0
    while attempts and len(best) > min_bins:
        max_waste = (len(best) - 1) * capacity - total_size - total_waste
        completion = None
        if state.present and max_waste >= 0 and state.steps > 0:
            largest = state.present.bit_length() - 1
            state.change([largest], -1)
            completion = next(
                islice(
                    state.fillings(capacity - largest, max_waste), attempts[-1], None
                ),
                None,
            )
            state.change([largest], 1)
            attempts[-1] += 1
            state.steps -= attempts[-1]
        if completion is not None:
            path.append([largest, *completion])
            state.change(path[-1], -1)
            total_waste += capacity - sum(path[-1])
            attempts.append(0)
            continue
        if not state.present or len(path) > max_depth:
            max_depth = max(max_depth, len(path))
            best = min(
                best, path + best_fit_decreasing(state.items(), capacity), key=len
            )
        if not path or state.steps <= 0:
            break
        attempts.pop()
        total_waste -= capacity - sum(path[-1])
        state.change(path.pop(), 1)
    return best
