"""NumPy geometry helpers for the few sequential track operations that depend on their own earlier results."""

import numpy as np
import pyarrow as pa

from searoom.functions.geo import EARTH_RADIUS_KM, METRES_PER_NM

# Column order of a point array: epoch seconds, latitude and longitude.
POINT_COLUMNS = ("second", "lat", "lon")


def to_points(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert an Arrow batch or table to a point array."""
    return np.column_stack(
        [np.asarray(batch[name], dtype=float) for name in POINT_COLUMNS]
    )


def distances_m(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute haversine distances in metres. Either argument may be a single point or an array of points."""
    haversines = np.sin(np.radians(end[..., 1:] - start[..., 1:]) / 2) ** 2
    cos_lat_product = np.cos(np.radians(start[..., 1])) * np.cos(
        np.radians(end[..., 1])
    )
    half_chord = np.sqrt(
        np.minimum(haversines[..., 0] + cos_lat_product * haversines[..., 1], 1.0)
    )
    return np.arcsin(half_chord) * (2000 * EARTH_RADIUS_KM)


def is_reachable(start: np.ndarray, end: np.ndarray, max_knots: float) -> np.ndarray:
    """Return whether the implied speed is at most `max_knots`. Elapsed time is clamped to at least one second."""
    hours = np.maximum(end[..., 0] - start[..., 0], 1.0) / 3600
    return distances_m(start, end) / METRES_PER_NM / hours <= max_knots
