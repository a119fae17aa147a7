"""Group the pings of one MMSI and hour into strands: tracklets that are feasible for a single vessel.

Consecutive nearby pings form runs, which are detected in one vectorized pass per batch. Runs that start
in the same second are then assigned together, so an hour takes at most 3600 iterations regardless of
the number of pings.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from searoom.functions.clock import SECONDS_PER_HOUR
from searoom.functions.geo import EARTH_RADIUS_KM, METRES_PER_NM
from searoom.operators.ordered_groups import Batches
from searoom.tracks.arrays import POINT_COLUMNS, is_reachable, distances_m, to_points

# A feasible step up to this distance stays on the current strand, skipping the nearest-neighbour search.
RUN_STEP_M = 200


def spin_strands(key: tuple, batches: Batches, max_knots: float) -> Batches:
    """Add a zero-based `strand` ID to pings sorted in track order."""
    strand_ends = np.empty((0, len(POINT_COLUMNS)))
    last_point = np.full(len(POINT_COLUMNS), np.nan)
    current_strand = -1
    for batch in _align_batches_to_seconds(batches):
        points = to_points(batch)
        prev_points = np.vstack([last_point, points[:-1]])
        is_run_start = ~(
            is_reachable(prev_points, points, max_knots)
            & (distances_m(prev_points, points) <= RUN_STEP_M)
        )
        # Run 0 continues the last run of the previous batch and may be empty.
        run_starts = points[is_run_start]
        run_end_idx = np.flatnonzero(np.append(is_run_start, True)) - 1
        if not is_run_start[0]:
            strand_ends[current_strand] = points[run_end_idx[0]]
        strand_ids = np.full(len(run_end_idx), current_strand)
        for start, stop in pairwise(
            [*np.unique(run_starts[:, 0], return_index=True)[1], len(run_starts)]
        ):
            assigned_ids = _assign_runs_to_strands(
                strand_ends, run_starts[start:stop], max_knots
            )
            if (num_new_strands := assigned_ids.max() + 1 - len(strand_ends)) > 0:
                strand_ends = np.pad(strand_ends, [(0, num_new_strands), (0, 0)])
            strand_ids[start + 1 : stop + 1], strand_ends[assigned_ids] = (
                assigned_ids,
                points[run_end_idx[start + 1 : stop + 1]],
            )
        last_point = points[-1]
        current_strand = strand_ids[-1]
        yield batch.append_column(
            "strand", pa.array(strand_ids[np.cumsum(is_run_start)])
        )


def _align_batches_to_seconds(batches: Batches) -> Batches:
    """Rebatch rows so that no second spans two batches, making results independent of batch boundaries."""
    buffered = next(batches)
    for batch in batches:
        split_idx = int(
            np.searchsorted(buffered["second"].to_numpy(), batch["second"][0].as_py())
        )
        if split_idx:
            yield buffered.slice(0, split_idx)
        buffered = pa.concat_batches([buffered.slice(split_idx), batch])
    yield buffered


def _assign_runs_to_strands(
    strand_ends: np.ndarray, run_starts: np.ndarray, max_knots: float
) -> np.ndarray:
    """Assign runs starting in the same second to their nearest reachable strand, or to a new one.

    If several runs match the same strand, the nearest is assigned to it and the rest start new strands.
    """
    assigned_ids = np.full(len(run_starts), -1)
    if len(strand_ends):
        max_distance_m = (
            np.maximum(run_starts[0, 0] - strand_ends[:, 0], 1)
            * max_knots
            * METRES_PER_NM
            / SECONDS_PER_HOUR
        )
        similarity = _to_unit_vectors(run_starts) @ _to_unit_vectors(strand_ends).T
        similarity[similarity < np.cos(max_distance_m / 1000 / EARTH_RADIUS_KM)] = (
            -np.inf
        )
        nearest_ids = similarity.argmax(axis=1)
        candidates = np.argsort(
            -similarity[np.arange(len(run_starts)), nearest_ids], kind="stable"
        )
        candidates = candidates[
            is_reachable(
                strand_ends[nearest_ids[candidates]], run_starts[candidates], max_knots
            )
        ]
        matched_ids, best_idx = np.unique(nearest_ids[candidates], return_index=True)
        assigned_ids[candidates[best_idx]] = matched_ids
    return np.where(
        assigned_ids < 0,
        len(strand_ends) + np.cumsum(assigned_ids < 0) - 1,
        assigned_ids,
    )


def _to_unit_vectors(points: np.ndarray) -> np.ndarray:
    """Convert points to Earth-centred unit vectors, whose dot products are cosines of angular distances."""
    lat, lon = np.radians(points[:, 1:]).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
