"""Bin packing by bin completion, based on Korf, "A New Algorithm for Optimal Bin Packing".

The branch-and-bound search fills one bin at a time, starting from the largest remaining item and trying
only undominated completions, fullest first. A branch is pruned when it wastes too much space to beat the
incumbent, initially the best-fit-decreasing solution. Bins are lists of sizes, since items of equal size
are interchangeable.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, in decreasing order of size, into the fullest bin it fits in."""
    bins: Bins = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(bins_by_free_space, (size, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(position)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Waste is the free space in the bins of large items that the small items can't fill.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return int(-(-(sum(sizes) + waste) // capacity))


def pack_with_bin_completion(
    sizes: Sequence[int], capacity: int, patience: int, incumbent: Bins | None = None
) -> Bins:
    """Return the packing with the fewest bins found, never worse than best-fit decreasing or ``incumbent``.

    The result is optimal unless the search stops early, after ``patience`` rejected or backtracked completions.
    """
    best = best_fit_decreasing(sizes, capacity)
    best = incumbent if incumbent is not None and len(incumbent) < len(best) else best
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes, patience)
    bins: Bins = []
    branches: list[Iterator[list[int]]] = []
    waste = 0
    while len(best) > lower_bound and remaining.patience > 0:
        if not remaining.sizes:
            best = list(bins)
        else:
            if len(branches) == len(bins):
                branches.append(remaining.completions(capacity))
            candidate_bin = next(branches[-1], None)
            if (
                candidate_bin is not None
                and waste + capacity - sum(candidate_bin)
                <= (len(best) - 1) * capacity - total_size
            ):
                bins.append(candidate_bin)
                remaining.take(candidate_bin)
                waste += capacity - sum(candidate_bin)
                continue
            branches.pop()
        if not bins:
            break
        remaining.put_back(removed_bin := bins.pop())
        remaining.patience -= 1
        waste -= capacity - sum(removed_bin)
    return best


class _RemainingItems:
    """Multiset of the items not yet packed. Subset sums are stored as integer bitsets, one bit per sum."""

    def __init__(self, sizes: Iterable[int], patience: int) -> None:
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.patience = patience

    def take(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Iterable[int]) -> None:
        for size in items:
            self.counts[size] += 1
            if self.counts[size] == 1:
                insort(self.sizes, size)

    def completions(self, capacity: int) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest item, fullest first."""
        largest = self.sizes[-1]
        free_space = capacity - largest

        def count_available(size: int) -> int:
            return self.counts.get(size, 0) - (size == largest)

        if count_available(free_space):
            yield [
                largest,
                free_space,
            ]  # an item that fits exactly dominates every other completion
            return
        # Exact-fit pairs are cheap to find. Try the most balanced first to save small items for later gaps.
        for size in self.sizes[
            bisect_left(self.sizes, (free_space + 1) // 2) : bisect_left(
                self.sizes, free_space
            )
        ]:
            if count_available(size) and count_available(free_space - size) > (
                2 * size == free_space
            ):
                yield [largest, size, free_space - size]

        candidates = [
            (size, count_available(size))
            for size in self.sizes[: bisect_right(self.sizes, free_space)]
            if count_available(size)
        ]
        reachable = [1]
        free_space_mask = (2 << free_space) - 1
        for size, count in candidates:
            subset_sums = reachable[-1]
            for _ in range(min(count, free_space // size)):
                subset_sums |= subset_sums << size
            reachable.append(subset_sums & free_space_mask)
        while reachable[-1]:
            target = reachable[-1].bit_length() - 1
            reachable[-1] ^= 1 << target
            for completion in _iter_subsets_with_sum(
                candidates, reachable, len(candidates), target
            ):
                if (target < free_space or len(completion) != 2) and not _is_dominated(
                    completion, candidates, free_space - target
                ):
                    yield [largest, *completion]
                self.patience -= 1
                if self.patience <= 0:
                    return


def _iter_subsets_with_sum(
    size_counts: Sequence[tuple[int, int]],
    reachable: Sequence[int],
    end: int,
    target: int,
) -> Iterator[list[int]]:
    """Yield the subsets of ``size_counts[:end]`` that sum to ``target``.

    ``reachable[i]`` is the bitset of subset sums of ``size_counts[:i]``.
    """
    if target == 0:
        yield []
    for index in reversed(range(min(end, bisect_left(size_counts, (target + 1, 0))))):
        size, count = size_counts[index]
        for n_copies in range(min(count, target // size), 0, -1):
            if reachable[index] >> (target - n_copies * size) & 1:
                for rest in _iter_subsets_with_sum(
                    size_counts, reachable, index, target - n_copies * size
                ):
                    yield [size] * n_copies + rest


def _is_dominated(
    completion: Sequence[int], size_counts: Sequence[tuple[int, int]], slack: int
) -> bool:
    """Check whether an unused item could be added, or replace a smaller item or several with no larger total size."""
    subset_sums, dominating_sizes = 0, (2 << slack) - 2
    for size in completion:
        multi_item_sums = subset_sums << size
        subset_sums |= multi_item_sums | 1 << size
        dominating_sizes |= multi_item_sums
    for extra in range(1, slack + 1):
        dominating_sizes |= subset_sums << extra
    used_counts = Counter(completion)
    return any(
        dominating_sizes >> size & 1 and count > used_counts[size]
        for size, count in size_counts
    )
