"""Hamming distance self-join of 64-bit fingerprints, using a path-compressed binary trie."""

from dataclasses import dataclass

import numpy as np

# Node pairs are processed depth first in batches of this size to bound the join's memory use.
_PAIRS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class _Trie:
    """Trie over sorted keys. Each node spans keys `first` to `last`, which differ only in the low `free` bits."""

    first: np.ndarray
    last: np.ndarray
    free: np.ndarray
    # Index of the left child; the right child is at left + 1. Leaves have no free bits and no children.
    left: np.ndarray


def label_connected_components(
    fingerprints: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Return a connected component label for each of the distinct input fingerprints.

    Two fingerprints share an edge if they agree on the `mask` bits and differ in at most `max_distance`
    bits. The masked bits form the top of the trie, where a node is paired only with itself. Below that,
    node pairs are traversed together and pruned once the distance between their prefixes exceeds the
    limit. Edges are merged into components as they are found, so memory does not grow with the edge count.
    """
    keys = _move_masked_bits_first(fingerprints, mask)
    order = np.argsort(keys)
    keys = keys[order]
    trie = _build_trie(keys)
    prefix = keys[trie.first]
    labels = np.arange(len(keys))
    subtree_labels = _compute_subtree_labels(trie, labels)

    children = trie.left[(trie.free > 0) & (trie.free <= 64 - mask.bit_count())]
    stack = [(children, children + 1)]
    while stack:
        nodes_a, nodes_b = stack.pop()
        if len(nodes_a) > _PAIRS_PER_STEP:
            stack.append((nodes_a[_PAIRS_PER_STEP:], nodes_b[_PAIRS_PER_STEP:]))
            nodes_a = nodes_a[:_PAIRS_PER_STEP]
            nodes_b = nodes_b[:_PAIRS_PER_STEP]
        higher = np.where(trie.free[nodes_a] >= trie.free[nodes_b], nodes_a, nodes_b)
        lower = nodes_a + nodes_b - higher
        distances = np.bitwise_count(
            (prefix[higher] ^ prefix[lower]) >> trie.free[higher]
        )
        is_candidate = (distances <= max_distance) & (
            subtree_labels[higher] != subtree_labels[lower]
        )
        higher = higher[is_candidate]
        lower = lower[is_candidate]
        is_leaf = trie.free[higher] == 0
        if is_leaf.any():
            labels = _merge(
                labels, trie.first[higher[is_leaf]], trie.first[lower[is_leaf]]
            )
            subtree_labels = _compute_subtree_labels(trie, labels)
        if not is_leaf.all():
            children = trie.left[higher[~is_leaf]]
            stack.append(
                (np.concatenate([children, children + 1]), np.tile(lower[~is_leaf], 2))
            )
    return labels[np.argsort(order)]


def _move_masked_bits_first(fingerprints: np.ndarray, mask: int) -> np.ndarray:
    keys = np.zeros_like(fingerprints)
    for bit in sorted(range(64), key=lambda bit: (mask >> bit & 1, bit), reverse=True):
        keys = keys << 1 | fingerprints >> bit & 1
    return keys


def _build_trie(keys: np.ndarray) -> _Trie:
    """Build the trie level by level from sorted, distinct keys."""
    powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
    levels = []
    first = np.array([0])
    last = np.array([len(keys) - 1])
    while len(first):
        free = np.searchsorted(powers, keys[first] ^ keys[last], "right").astype(
            np.uint64
        )
        levels.append((first, last, free))
        first = first[free > 0]
        last = last[free > 0]
        split_bit = free[free > 0] - 1
        split_idx = np.searchsorted(keys, keys[last] >> split_bit << split_bit)
        first = np.column_stack([first, split_idx]).ravel()
        last = np.column_stack([split_idx - 1, last]).ravel()
    first, last, free = map(np.concatenate, zip(*levels))
    return _Trie(first, last, free, 2 * np.cumsum(free > 0) - 1)


def _compute_subtree_labels(trie: _Trie, labels: np.ndarray) -> np.ndarray:
    """Return each subtree's label, or a unique negative value if mixed. Pairs with equal labels can be skipped."""
    run_ids = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
    return np.where(
        run_ids[trie.first] == run_ids[trie.last],
        labels[trie.first],
        ~np.arange(len(trie.first)),
    )


def _merge(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components of each (src, dst) edge. Each returned label is its component's lowest key index."""
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while ((roots := labels[labels]) != labels).any():
            labels = roots
    return labels
