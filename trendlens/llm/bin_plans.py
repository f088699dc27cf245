"""Plan bin packing from a histogram of item lengths, so the plan size depends only on the capacity.

The reduction is procedure MTRP of Martello and Toth, "Lower Bounds and Reduction Procedures for the
Bin Packing Problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, each holding items of the given ``lengths`` in order."""

    count: int
    lengths: tuple[int, ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the bins that provably belong to an optimal packing, then pack the rest with best-fit decreasing."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and the capacity of {capacity}")
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return the dominant bins of up to three items and a histogram of the remaining items.

    Removing items can only remove alternatives, so a dominant set is fixed as many times as the item
    counts allow. The search repeats until the reduced instance yields no new dominant set.
    """
    remaining = {length: count for length, count in sorted(histogram.items()) if count}
    fixed_bins = []
    items = _expand_capped_histogram(remaining)
    changed = True
    while changed:
        changed = False
        for length in reversed(list(remaining)):
            while length in remaining and (
                lengths := _find_dominant_set(length, items, capacity)
            ):
                fixed_bins.append(
                    BinGroup(
                        min(remaining[item] // lengths.count(item) for item in lengths),
                        lengths,
                    )
                )
                for item in lengths:
                    remaining[item] -= fixed_bins[-1].count
                remaining = {item: count for item, count in remaining.items() if count}
                items = _expand_capped_histogram(remaining)
                changed = True
    return fixed_bins, remaining


def _expand_capped_histogram(histogram: Mapping[int, int]) -> list[int]:
    """Expand a sorted histogram into ascending items, capped at four per length; no dominance check needs more."""
    return np.repeat(
        list(histogram), [min(count, 4) for count in histogram.values()]
    ).tolist()


def _find_dominant_set(
    length: int, items: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant feasible set containing an item of ``length``, or None if none is found."""
    residual = capacity - length
    candidates = items[: bisect_right(items, residual)]
    if length <= residual:
        candidates.remove(length)
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if (
        largest == residual
        or len(candidates) == 1
        or candidates[0] + candidates[1] > residual
    ):
        return length, largest
    if len(candidates) > 2 and sum(candidates[:3]) <= residual:
        return None

    sizes = np.array(candidates)
    pair_indices = (
        np.minimum(
            np.searchsorted(sizes, residual - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    if (sizes + sizes[pair_indices])[pair_indices >= 0].max() <= largest:
        return length, largest
    if pair_indices[-1] >= 0:
        second = candidates[pair_indices[-1]]
        larger = candidates[bisect_right(candidates, second) :][:2]
        if len(larger) < 2 or sum(larger) > residual:
            return length, largest, second
    return None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are filled in bulk."""

    def residual_capacity(group: BinGroup) -> int:
        return capacity - sum(group.lengths)

    sorted_groups: list[BinGroup] = []
    for length, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            best_index = bisect_left(sorted_groups, length, key=residual_capacity)
            group = (
                sorted_groups.pop(best_index)
                if best_index < len(sorted_groups)
                else BinGroup(num_items, ())
            )
            # The selected bin remains the best fit until it can't hold another item of this length.
            items_per_bin = min(residual_capacity(group) // length, num_items)
            num_bins = min(group.count, num_items // items_per_bin)
            insort(
                sorted_groups,
                BinGroup(num_bins, group.lengths + (length,) * items_per_bin),
                key=residual_capacity,
            )
            if group.lengths and num_bins < group.count:
                insort(
                    sorted_groups,
                    BinGroup(group.count - num_bins, group.lengths),
                    key=residual_capacity,
                )
            num_items -= num_bins * items_per_bin
    return sorted_groups
