"""Bin packing on a histogram of item sizes: Martello-Toth reduction, then best-fit decreasing.

Items of the same size are interchangeable, as are bins with the same contents. Operating on counts
makes time and memory depend only on the capacity, not on the number of items. See Martello and
Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """`count` identical bins, each with `room` spare capacity and `runs` of (size, item count)."""

    room: int
    count: int
    runs: tuple[tuple[int, int], ...]


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], list[BinGroup]]:
    """Return the bins fixed by the reduction and the best-fit bins for the remaining items."""
    if any(not 0 < size <= capacity for size in histogram):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    item_counts = np.zeros(capacity + 1, np.int64)
    item_counts[list(histogram)] = list(histogram.values())
    fixed_bins = reduce_instance(item_counts)
    return fixed_bins, best_fit_decreasing(item_counts)


def reduce_instance(item_counts: np.ndarray) -> list[BinGroup]:
    """Fix bins that belong to some optimal packing and subtract their items from `item_counts`.

    `item_counts` holds the number of unpacked items of each size, from 0 to the capacity. A dominant
    set stays dominant as items are removed, so it is fixed as many times as the counts allow.
    """
    capacity, fixed_bins = len(item_counts) - 1, []
    prev_n_fixed = None
    while prev_n_fixed != len(fixed_bins):
        prev_n_fixed = len(fixed_bins)
        for size in np.flatnonzero(item_counts)[::-1].tolist():
            while item_counts[size]:
                item_counts[size] -= 1
                dominant_items = _find_dominant_items(
                    item_counts[: capacity - size + 1]
                )
                item_counts[size] += 1
                if dominant_items is None:
                    break
                contents = Counter([size, *dominant_items])
                n_bins = min(
                    int(item_counts[item]) // n for item, n in contents.items()
                )
                for item, n in contents.items():
                    item_counts[item] -= n * n_bins
                fixed_bins.append(
                    BinGroup(
                        capacity - size - sum(dominant_items),
                        n_bins,
                        tuple(contents.items()),
                    )
                )
    return fixed_bins


def _find_dominant_items(item_counts: np.ndarray) -> list[int] | None:
    """Return up to two items that dominate every other feasible set, or None if none provably do.

    `item_counts` holds the number of items of each size, up to the bin's residual capacity.
    """
    residual = len(item_counts) - 1
    sizes = np.flatnonzero(item_counts)
    if not len(sizes):
        return []
    # None of the checks below needs more than three items of the same size.
    items = np.repeat(sizes, np.minimum(item_counts[sizes], 3))
    largest = int(items[-1])
    if largest == residual or len(items) == 1 or items[:2].sum() > residual:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= residual:
        return None

    # At most two items fit. Pair each item with the largest later item that fits alongside it.
    match_idx = np.searchsorted(items, residual - items, side="right") - 1
    smaller_idx = np.flatnonzero(match_idx > np.arange(len(items)))
    if (items[smaller_idx] + items[match_idx[smaller_idx]]).max() <= largest:
        return [largest]
    second = int(items[smaller_idx[-1]])
    return [largest, second] if largest + second <= residual else None


def best_fit_decreasing(item_counts: np.ndarray) -> list[BinGroup]:
    """Pack the items in decreasing size order, each into the fullest bin that can hold it."""
    capacity = len(item_counts) - 1
    sorted_groups = [BinGroup(capacity, int(item_counts.sum()), ())]
    for size in np.flatnonzero(item_counts)[::-1].tolist():
        n_unpacked = int(item_counts[size])
        while n_unpacked:
            residual, n_bins, runs = sorted_groups.pop(
                bisect_left(sorted_groups, (size,))
            )
            # A bin remains the best fit as long as another item of this size fits in it.
            items_per_bin = min(residual // size, n_unpacked)
            n_filled = min(n_bins, n_unpacked // items_per_bin)
            n_unpacked -= items_per_bin * n_filled
            insort(
                sorted_groups,
                BinGroup(
                    residual - items_per_bin * size,
                    n_filled,
                    (*runs, (size, items_per_bin)),
                ),
            )
            if n_filled < n_bins:
                insort(sorted_groups, BinGroup(residual, n_bins - n_filled, runs))
    return [group for group in sorted_groups if group.runs]
