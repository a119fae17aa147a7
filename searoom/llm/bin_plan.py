"""Bin packing on a histogram of sizes: dominance reduction, then best-fit decreasing.

Items of the same size are interchangeable, so each step places as many of them as possible. Time and
memory depend on the bin capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990). It fixes a bin of up to three items if they dominate every other feasible set containing
the bin's largest item. Some optimal packing then contains that bin, so the reduction preserves optimality.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """Assignment of same-size items: `per_bin` in each of `bins` consecutive bins, starting at `offset`."""

    size: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return placements for all items, given their counts per size from 1 to `capacity`. Bins are 0-indexed.

    Each size splits only a few bin ranges, and filling a range at least halves its free space. The plan
    therefore has O(capacity log capacity) entries.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in histogram.items():
        if size is None or not 1 <= size <= capacity:
            raise ValueError(f"A length of {size} is not from 1 to {capacity}")
        counts[size] = count
    placements, next_bin = [], 0
    for sizes, num_bins in extract_dominant_bins(counts):
        placements += [
            Placement(size, next_bin, num_bins, 1, sum(sizes[:i]))
            for i, size in enumerate(sizes)
        ]
        next_bin += num_bins
    return [*placements, *_pack_best_fit(counts, next_bin)]


def extract_dominant_bins(counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Remove dominant sets from `counts` in place until none remain, yielding each with its bin count."""
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (dominant_items := _find_dominant_items(counts, size)) is not None
            ):
                # Removing items only removes alternatives, so the set stays dominant while enough items remain.
                unique_sizes, per_bin = np.unique(
                    [size, *dominant_items], return_counts=True
                )
                num_bins = int((counts[unique_sizes] // per_bin).min())
                counts[unique_sizes] -= num_bins * per_bin
                changed = True
                yield (size, *dominant_items), num_bins


def _find_dominant_items(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Return up to two item sizes that form a dominant set with an item of `size`, or None if none is found."""
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1].copy()
    other_counts[size : size + 1] -= 1
    sizes = np.flatnonzero(other_counts)
    # No dominance rule needs more than three items of the same size.
    candidates = np.repeat(sizes, np.minimum(other_counts[sizes], 3))
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    rest = candidates[:-1]
    if largest == free_space:
        return (largest,)
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    # At most two items fit. The largest dominates unless some feasible pair has a larger total.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_idx])[pair_idx >= 0].max(initial=0) <= largest:
        return (largest,)
    # The largest and its best-fitting second item dominate unless two items larger than that one fit together.
    fits_with_largest = rest[rest <= free_space - largest]
    larger = candidates[len(fits_with_largest) :]
    if len(fits_with_largest) and (len(larger) < 2 or larger[:2].sum() > free_space):
        return largest, int(fits_with_largest[-1])
    return None


def _pack_best_fit(counts: np.ndarray, first_bin: int) -> Iterator[Placement]:
    """Place each item, largest first, in the fullest bin with enough free space."""
    capacity = len(counts) - 1
    # Sorted ranges of equally full bins as (free space, first bin, bin count); initially one empty bin per item.
    bin_ranges = [(capacity, first_bin, int(counts.sum()))]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, start_bin, available_bins = bin_ranges.pop(
                bisect_left(bin_ranges, (size,))
            )
            # A bin that receives an item remains the best fit for this size until no more fit.
            per_bin = min(free_space // size, remaining)
            num_bins = min(available_bins, remaining // per_bin)
            yield Placement(size, start_bin, num_bins, per_bin, capacity - free_space)
            remaining -= num_bins * per_bin
            insort(bin_ranges, (free_space - per_bin * size, start_bin, num_bins))
            if num_bins < available_bins:
                insort(
                    bin_ranges,
                    (free_space, start_bin + num_bins, available_bins - num_bins),
                )
