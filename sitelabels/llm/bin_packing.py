"""Bin packing on a histogram of item sizes. The cost depends on the bin capacity, not on the number of items."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of `count` identical bins, whose `contents` are (item size, items per bin) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the bins that provably belong to an optimal packing, then pack the rest with best-fit decreasing."""
    if not all(0 < size <= capacity for size in histogram):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction, returning the fixed bins and the remaining histogram.

    Item set A dominates set B if B can be partitioned into subsets that are each no larger than a distinct item
    of A. If a set of up to three items dominates every other feasible set containing one of its items, some
    optimal packing includes that bin. Removing items only eliminates competing sets, so the bin is repeated as
    many times as the remaining items allow.
    """
    unpacked = _UnpackedItems(histogram)
    fixed_bins = []
    while True:
        num_fixed_before = len(fixed_bins)
        for size in unpacked.sizes[::-1]:
            while unpacked.counts[size] and (
                dominant_set := _find_dominant_set(unpacked, size, capacity)
            ):
                fixed_bins.append(unpacked.take_all(dominant_set))
        if len(fixed_bins) == num_fixed_before:
            return fixed_bins, {size: unpacked.counts[size] for size in unpacked.sizes}


def _find_dominant_set(
    unpacked: _UnpackedItems, size: int, capacity: int
) -> list[int] | None:
    residual = capacity - size
    second = unpacked.largest(at_most=residual, besides=[size])
    if second is None:
        return [size]
    smallest = unpacked.smallest(3, besides=[size])
    if second == residual or len(smallest) < 2 or sum(smallest[:2]) > residual:
        return [size, second]
    if len(smallest) == 3 and sum(smallest) <= residual:
        return None

    # At most two more items fit, and `second` dominates the larger one. Only pairs whose smaller item exceeds
    # `third` remain to be checked; their combined size must not exceed `second`.
    third = unpacked.largest(at_most=residual - second, besides=[size, second])
    for smaller in unpacked.sizes[
        bisect_right(unpacked.sizes, third or 0) : bisect_right(
            unpacked.sizes, residual // 2
        )
    ]:
        larger = (
            unpacked.largest(at_most=residual - smaller, besides=[size, smaller]) or 0
        )
        if (
            unpacked.spare(smaller, besides=[size])
            and larger >= smaller
            and smaller + larger > second
        ):
            return None
    return [size, second, third] if third else [size, second]


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin that can hold it. Identical bins are filled as a group."""
    bins_by_residual = [(capacity, BinGroup((), sum(histogram.values())))]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            residual, group = bins_by_residual.pop(
                bisect_left(bins_by_residual, (size,))
            )
            # A bin that receives an item remains the best fit until it cannot hold another of that size.
            items_per_bin = min(residual // size, remaining)
            num_filled = min(group.count, remaining // items_per_bin)
            insort(
                bins_by_residual,
                (
                    residual - items_per_bin * size,
                    BinGroup((*group.contents, (size, items_per_bin)), num_filled),
                ),
            )
            if num_filled < group.count:
                insort(
                    bins_by_residual,
                    (residual, BinGroup(group.contents, group.count - num_filled)),
                )
            remaining -= items_per_bin * num_filled
    return [group for _, group in bins_by_residual if group.contents]


class _UnpackedItems:
    """Multiset of items not yet assigned to a bin. `besides` lists the items to exclude from a lookup."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def spare(self, size: int, besides: list[int]) -> int:
        return max(self.counts[size] - besides.count(size), 0)

    def largest(self, at_most: int, besides: list[int]) -> int | None:
        end = bisect_right(self.sizes, at_most)
        candidates = self.sizes[max(end - len(besides) - 1, 0) : end]
        return max(
            (size for size in candidates if self.spare(size, besides)), default=None
        )

    def smallest(self, count: int, besides: list[int]) -> list[int]:
        candidates = self.sizes[: count + len(besides)]
        return [
            size
            for size in candidates
            for _ in range(min(self.spare(size, besides), count))
        ][:count]

    def take_all(self, items: list[int]) -> BinGroup:
        """Fill as many bins as possible with exactly these item sizes, removing the items used."""
        contents = sorted(Counter(items).items(), reverse=True)
        num_bins = min(
            self.counts[size] // items_per_bin for size, items_per_bin in contents
        )
        for size, items_per_bin in contents:
            self.counts[size] -= items_per_bin * num_bins
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinGroup(tuple(contents), num_bins)
