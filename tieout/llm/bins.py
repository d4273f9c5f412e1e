"""Bin packing on a histogram of item sizes, so the cost does not grow with the number of items."""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``copies`` identical bins, each holding ``contents`` as (size, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    copies: int


def plan_bins(counts: dict[int, int], capacity: int) -> list[BinGroup]:
    """Pack ``counts`` items of each size using dominance reduction, then best-fit decreasing."""
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return extract_dominant_sets(histogram) + best_fit_decreasing(histogram)


def extract_dominant_sets(histogram: np.ndarray) -> list[BinGroup]:
    """Return bins that belong to an optimal packing, removing their items from ``histogram``.

    This is the reduction of Martello and Toth (1990). A set dominates another with the same item
    if the other's remaining items can be grouped so that each group fits in one of its own items.
    Removing items only eliminates competing sets, so a dominant set is reused as many times as the
    remaining counts allow.
    """
    fixed_bins, previous_count = [], -1
    while len(fixed_bins) > previous_count:
        previous_count = len(fixed_bins)
        for size in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[size]
                and (items := _find_dominant_items(size, histogram)) is not None
            ):
                contents = tuple(Counter([size, *map(int, items)]).items())
                copies = int(
                    min(histogram[item_size] // count for item_size, count in contents)
                )
                for item_size, count in contents:
                    histogram[item_size] -= count * copies
                fixed_bins.append(BinGroup(contents, copies))
    return fixed_bins


def _find_dominant_items(size: int, histogram: np.ndarray) -> list[int] | None:
    """Return up to two items that form a dominant set with an item of ``size``, or None."""
    free_space = len(histogram) - 1 - size
    sizes = np.arange(free_space + 1)
    items = np.repeat(sizes, np.minimum(histogram[sizes] - (sizes == size), 3))
    if len(items) < 2 or items[-1] == free_space or items[:2].sum() > free_space:
        return list(items[-1:])
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    best_match = np.searchsorted(items, free_space - items, side="right") - 1
    smaller = np.flatnonzero(best_match > np.arange(len(items)))
    if items[-1] >= (items[smaller] + items[best_match[smaller]]).max():
        return [items[-1]]
    return (
        [items[-1], items[smaller[-1]]]
        if best_match[smaller[-1]] == len(items) - 1
        else None
    )


def best_fit_decreasing(histogram: np.ndarray) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin it fits, batching identical bins."""
    capacity, open_bins = len(histogram) - 1, []
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        while remaining:
            i = bisect_left(open_bins, (size,))
            free, bins = (
                open_bins.pop(i)
                if i < len(open_bins)
                else (capacity, BinGroup((), remaining))
            )
            per_bin = min(free // size, remaining)
            filled = min(bins.copies, remaining // per_bin)
            insort(
                open_bins,
                (
                    free - per_bin * size,
                    BinGroup((*bins.contents, (size, per_bin)), filled),
                ),
            )
            if bins.contents and filled < bins.copies:
                insort(open_bins, (free, BinGroup(bins.contents, bins.copies - filled)))
            remaining -= per_bin * filled
    return [bins for _, bins in open_bins]
