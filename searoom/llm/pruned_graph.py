"""Per-shard search graph with batched beam search, based on Subramanya et al., "DiskANN" (2019).

Points are inserted in batches of increasing size. Greedy search finds candidate neighbours for each new point,
and robust pruning selects a diverse subset. Adjacency lists are rows of node ids, padded with NO_NODE.
"""

import numpy as np

from searoom.llm.batches import concat_ranges, find_run_starts

NO_NODE = -1

# Use multiple entry points so that a search does not get stuck in a single cluster.
_NUM_ENTRY_POINTS = 32
_SEARCH_BATCH_SIZE = 256
# Sentinel for an unused beam slot: it sorts last, counts as expanded, and decodes to NO_NODE.
_EMPTY_BEAM_ENTRY = np.iinfo(np.int64).max
# Cap the norm so that inverting a tiny vector does not overflow float32.
_MAX_INVERTED_NORM = 1e6


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the adjacency lists for `vectors`, which must be distinct and in random order.

    Pruning keeps up to `degree` edges per node, and reverse edges may add another `degree // 2`. One extra
    edge connects each node to the next, which guarantees that every node is reachable.
    """
    points = _moebius_transform(vectors)
    half_sq_norms = np.square(points).sum(axis=1) / 2
    adjacency = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(2 * n_inserted, n_inserted + _SEARCH_BATCH_SIZE, len(points)),
        )
        _, visited = _beam_search(
            points[:n_inserted], half_sq_norms, adjacency, points[new_nodes], beam_width
        )
        adjacency[new_nodes, :degree] = robust_prune(
            points, new_nodes, visited, degree, alpha
        )
        _add_reverse_links(points, adjacency, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    next_nodes = (np.arange(len(points), dtype=np.int32)[:, None] + 1) % len(points)
    return np.hstack(
        [
            adjacency,
            np.where(
                (adjacency == next_nodes).any(axis=1, keepdims=True),
                NO_NODE,
                next_nodes,
            ),
        ]
    )


def search_graph(
    vectors: np.ndarray, adjacency: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the approximate top `beam_width` nodes for each query, by descending inner product."""
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    zero_bias = np.zeros(len(points), np.float32)
    batches = np.array_split(
        scaled_queries, len(scaled_queries) // _SEARCH_BATCH_SIZE + 1
    )
    return np.concatenate(
        [
            _beam_search(points, zero_bias, adjacency, batch, beam_width)[0]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours for each node from its candidates, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node. If slots remain,
    a second pass skips only candidates that are `alpha` times closer to a selected neighbour.
    """
    deltas = points[candidates] - points[nodes, None]
    sq_norms = np.square(deltas).sum(axis=2)
    dist_to_node = np.where(candidates == NO_NODE, np.inf, sq_norms)
    dot_products = deltas @ np.ascontiguousarray(deltas.transpose(0, 2, 1))
    dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    n_selected = np.zeros(len(nodes), np.int64)
    for factor in (1.0, alpha**2):
        while (
            eligible := (factor * dist_to_selected > dist_to_node)
            & (n_selected < degree)[:, None]
        ).any():
            rows = np.flatnonzero(eligible.any(axis=1))
            nearest = np.where(eligible, dist_to_node, np.inf).argmin(axis=1)[rows]
            selected[rows, n_selected[rows]] = candidates[rows, nearest]
            n_selected[rows] += 1
            dist_to_node[rows, nearest] = np.inf
            dist_to_nearest = (
                sq_norms[rows]
                + sq_norms[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            dist_to_selected[rows] = np.minimum(dist_to_selected[rows], dist_to_nearest)
    return selected


def _moebius_transform(vectors: np.ndarray) -> np.ndarray:
    """Divide each vector by its squared norm, following Zhou et al., "Moebius Transformation for Fast Inner
    Product Search on Graph" (2019). High-norm vectors, which rank top in most searches, become the graph's hubs.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = max_abs * np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    inverted = (
        vectors / norms * np.minimum(np.median(norms) / norms, _MAX_INVERTED_NORM)
    )
    return (inverted - np.median(inverted, axis=0)).astype(np.float32)


def _beam_search(
    points: np.ndarray,
    bias: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise bias - dot(point, query) for each query. Return the final beams and the expanded nodes.

    Each beam entry packs the cost, node id and an expanded flag into one int64 that sorts by cost.
    """
    # Each query has one flag for NO_NODE, pre-marked as seen, followed by one flag per node.
    seen = np.tile(np.arange(len(points) + 1) == 0, len(queries))
    beams = np.full((len(queries), beam_width), _EMPTY_BEAM_ENTRY)
    active = np.arange(len(queries))
    beam = beams
    visited = []
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points)), dtype=np.int32),
        (len(queries), 1),
    )
    while len(active):
        costs = (
            bias.take(candidates)
            - (points.take(candidates, axis=0) @ queries[active, :, None])[:, :, 0]
        )
        seen_idx = candidates + (active[:, None] * (len(points) + 1) + 1)
        entries = np.where(
            seen.take(seen_idx),
            _EMPTY_BEAM_ENTRY,
            _to_sortable_ints(costs) << 32 | candidates << 1,
        )
        seen.put(seen_idx, True)
        beam = np.sort(np.hstack([beam, entries]), axis=1)[:, :beam_width]

        rows = np.arange(len(active))
        best_idx = (beam & 1).argmin(axis=1)
        best = beam[rows, best_idx]
        beam[rows, best_idx] = best | 1
        if (is_done := best & 1 == 1).any():
            beams[active[is_done]] = beam[is_done]
            active = active[~is_done]
            beam = beam[~is_done]
            best = best[~is_done]
        visited.append(np.full(len(queries), NO_NODE, np.int32))
        visited[-1][active] = _decode_node_ids(best)
        candidates = adjacency[_decode_node_ids(best)]
    return _decode_node_ids(beams), np.column_stack(visited)


def _to_sortable_ints(costs: np.ndarray) -> np.ndarray:
    """Map float32 values to integers with the same sort order."""
    bits = costs.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _add_reverse_links(
    points: np.ndarray,
    adjacency: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add up to `degree` reverse edges per neighbour of the new nodes, and prune adjacency lists that overflow."""
    rows, columns = np.nonzero(adjacency[new_nodes] != NO_NODE)
    order = np.lexsort([columns, adjacency[new_nodes[rows], columns]])
    sources = new_nodes[rows[order]]
    targets = adjacency[sources, columns[order]]
    starts = find_run_starts(targets)
    nodes = targets[starts]
    sizes = np.minimum(np.diff(starts, append=len(targets)), degree)

    capacity = adjacency.shape[1]
    merged = np.hstack(
        [adjacency[nodes], np.full((len(nodes), degree), NO_NODE, np.int32)]
    )
    n_edges = (merged != NO_NODE).sum(axis=1)
    merged[np.repeat(np.arange(len(nodes)), sizes), concat_ranges(n_edges, sizes)] = (
        sources[concat_ranges(starts, sizes)]
    )
    overflowing = np.flatnonzero(n_edges + sizes > capacity)
    for batch in np.array_split(
        overflowing, len(overflowing) // _SEARCH_BATCH_SIZE + 1
    ):
        merged[batch, :degree] = robust_prune(
            points, nodes[batch], merged[batch], degree, alpha
        )
        merged[batch, degree:] = NO_NODE
    adjacency[nodes] = merged[:, :capacity]
