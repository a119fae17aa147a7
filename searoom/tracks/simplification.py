"""Simplify tracks within a tolerance, preserving both shape and timing.

Implements the top-down time-ratio (TD-TR) algorithm of Meratnia and de By, "Spatiotemporal Compression
Techniques for Moving Point Objects" (2004): a segment is split at the fix furthest from its expected
position at that time, assuming constant velocity between the endpoints.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.functions.geo import distance_m
from searoom.storage.scratch import materialize
from searoom.tracks.arrays import distances_m, to_points
from searoom.tracks.resampling import deduplicate_positions
from searoom.tracks.segments import with_voyages

TOLERANCE_M = 25.0
# Maximum segment size simplified in a single task. Larger segments go through a distributed split first.
FIXES_PER_TASK = 250_000

_SEGMENT_KEYS = ["mmsi", "voyage_no", "stretch"]


def simplify(
    tracks: DataFrame,
    tolerance_m: float = TOLERANCE_M,
    fixes_per_task: int = FIXES_PER_TASK,
) -> DataFrame:
    """Reduce voyages of any length to fixes from which the rest can be interpolated within the tolerance."""
    fix = F.struct(F.unix_seconds("ts").alias("second"), "lat", "lon").alias("fix")
    fixes = with_voyages(deduplicate_positions(tracks)).select(
        "mmsi", "voyage_no", F.lit(0).cast("long").alias("stretch"), fix
    )
    small_segment_dfs = []
    while True:
        fixes = materialize(fixes, "fixes")
        sizes = fixes.groupBy(_SEGMENT_KEYS).count()
        oversized = materialize(
            sizes.filter(F.col("count") > max(fixes_per_task, 2)).drop("count"),
            "long-stretches",
        )
        small_segment_dfs.append(fixes.join(oversized, _SEGMENT_KEYS, "left_anti"))
        if oversized.isEmpty():
            break
        fixes = _split(fixes.join(oversized, _SEGMENT_KEYS, "left_semi"), tolerance_m)

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fixes = batch["fixes"].flatten()
            segment_ids = batch["fixes"].value_parent_indices().to_numpy()
            keep_idx = _douglas_peucker_indices(
                to_points(pa.RecordBatch.from_struct_array(fixes)),
                segment_ids,
                tolerance_m,
            )
            yield batch.drop_columns("fixes").take(segment_ids[keep_idx]).append_column(
                "fix", fixes.take(keep_idx)
            )

    return (
        reduce(DataFrame.unionByName, small_segment_dfs)
        .groupBy(_SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list("fix")).alias("fixes"))
        .drop("stretch")
        .mapInArrow(
            simplify_batches,
            "mmsi long, voyage_no long, fix struct<second: long, lat: double, lon: double>",
        )
        .select(
            "mmsi",
            F.timestamp_seconds("fix.second").alias("ts"),
            "voyage_no",
            "fix.lat",
            "fix.lon",
        )
        .distinct()
    )


def _split(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Run one TD-TR iteration on oversized segments, reducing those within tolerance to their endpoints.

    The rest are split at the fix with the largest error and at the midpoint. Without the midpoint split,
    a back-and-forth ferry track would shrink by only one crossing per iteration. A fix at a split point
    belongs to both adjacent segments.
    """
    epoch_s = F.col("fix.second")
    fraction = (epoch_s - F.col("first.second")) / (
        F.col("last.second") - F.col("first.second")
    )
    expected = (
        F.col(f"first.{axis}")
        + (F.col(f"last.{axis}") - F.col(f"first.{axis}")) * fraction
        for axis in ("lat", "lon")
    )
    endpoints = fixes.groupBy(_SEGMENT_KEYS).agg(
        F.min("fix").alias("first"), F.max("fix").alias("last")
    )
    split_points = (
        fixes.join(materialize(endpoints, "stretch-ends"), _SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, "first", "last")
        .agg(
            F.max(
                F.struct(
                    distance_m("fix.lat", "fix.lon", *expected).alias("error_m"),
                    epoch_s,
                )
            ).alias("worst"),
            F.min(F.struct(F.abs(fraction - 0.5), epoch_s)).alias("middle"),
        )
    )
    needs_split = F.col("worst.error_m") > tolerance_m
    split_times = [F.col("worst.second"), F.col("middle.second")]
    first_part = sum(
        (needs_split & (epoch_s > split_s)).cast("int") for split_s in split_times
    )
    last_part = sum(
        (needs_split & (epoch_s >= split_s)).cast("int") for split_s in split_times
    )
    return (
        fixes.join(materialize(split_points, "stretch-cuts"), _SEGMENT_KEYS)
        .filter(needs_split | epoch_s.isin(F.col("first.second"), F.col("last.second")))
        .withColumn("part", F.explode(F.sequence(first_part, last_part)))
        .withColumn("stretch", F.col("stretch") * 3 + F.col("part"))
        .select(fixes.columns)
    )


def _douglas_peucker_indices(
    points: np.ndarray, segment_ids: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return the indices of the points to keep. Each pass splits all pending subsegments of all segments."""
    is_boundary = np.diff(segment_ids, prepend=-1, append=-1) != 0
    keep_mask = is_boundary[:-1] | is_boundary[1:]
    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        keep_idx = np.flatnonzero(keep_mask)
        next_kept = np.searchsorted(keep_idx, pending_idx)
        start = points[keep_idx[next_kept - 1]]
        end = points[keep_idx[next_kept]]
        actual = points[pending_idx]
        fraction = (actual[:, :1] - start[:, :1]) / (end[:, :1] - start[:, :1])
        error = distances_m(actual, start + (end - start) * fraction)

        _, offsets, subsegment_ids = np.unique(
            next_kept, return_index=True, return_inverse=True
        )
        max_error = np.maximum.reduceat(error, offsets)[subsegment_ids]
        peak_idx = np.flatnonzero((error == max_error) & (max_error > tolerance_m))
        keep_mask[
            pending_idx[
                peak_idx[np.unique(subsegment_ids[peak_idx], return_index=True)[1]]
            ]
        ] = True
        pending_idx = pending_idx[(max_error > tolerance_m) & ~keep_mask[pending_idx]]
    return np.flatnonzero(keep_mask)
