"""GPS jump filter that compares each ping with the last *kept* ping, parallelized within each track.

The filter is sequential, but its only state is one ping, the anchor, which expires once a vessel could
have crossed the whole area. Each track is therefore split into time buckets of a few hours (the `watch`
column) and processed in three passes:

1. For each bucket, find the few candidate start anchors (recent pings in the previous bucket that no
   later ping there would have replaced) and compute the end anchor that results from each.
2. Chain these small transition tables per vessel to resolve each bucket's actual start anchor.
3. Filter each bucket starting from its anchor.

The result is identical to a single sequential pass over the whole track.
"""

import math
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.functions.clock import SECONDS_PER_HOUR
from searoom.functions.geo import KM_PER_NM
from searoom.operators.ordered_groups import Batches, map_ordered_groups
from searoom.storage.scratch import materialize
from searoom.tracks.arrays import POINT_COLUMNS, is_reachable, to_points
from searoom.tracks.steps import TRACK_COLUMNS

# Bucket length as a multiple of the lookback, which is the time until an anchor expires.
_LOOKBACKS_PER_BUCKET = 4

# An anchor is (second, lat, lon). The expired sentinel is infinitely old, so any ping is reachable from it.
Anchor = tuple[float, float, float]
_EXPIRED_ANCHOR: Anchor = (-math.inf, 0.0, 0.0)

_BUCKET_KEYS = ("mmsi", "watch")
_SORT_COLUMNS = (*POINT_COLUMNS, "sog")


def clean_to_last_kept(tracks: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Keep the pings reachable from the last kept ping. All input pings must be inside the study area."""
    lookback_s = (
        math.ceil(
            2 * study.area.radius_km / KM_PER_NM / study.max_knots * SECONDS_PER_HOUR
        )
        + 1
    )
    bucket_s = lookback_s * _LOOKBACKS_PER_BUCKET
    pings = (
        materialize(tracks, "tracks")
        .withColumn("second", F.unix_seconds("ts"))
        .drop("ts")
    )
    bucket, expiry_bucket = (
        F.floor((F.col("second") + offset_s) / bucket_s) for offset_s in (0, lookback_s)
    )

    transitions = map_ordered_groups(
        pings.withColumn("watch", F.explode(F.sequence(bucket, expiry_bucket))).drop(
            "copies"
        ),
        _BUCKET_KEYS,
        _SORT_COLUMNS,
        partial(
            _compute_anchor_transitions, watch_s=bucket_s, max_knots=study.max_knots
        ),
        "mmsi long, watch long, start array<double>, end array<double>",
    )
    anchors = map_ordered_groups(
        transitions,
        ["mmsi"],
        ["watch"],
        _resolve_anchors,
        "mmsi long, watch long, anchor array<double>",
    )
    # The anchor row has a null `second`, so it sorts before the pings in its bucket.
    with_anchors = pings.withColumn("watch", bucket).unionByName(
        anchors, allowMissingColumns=True
    )
    valid_pings = map_ordered_groups(
        with_anchors,
        _BUCKET_KEYS,
        _SORT_COLUMNS,
        partial(_filter_bucket, max_knots=study.max_knots),
        with_anchors.schema,
    )
    return valid_pings.withColumn("ts", F.timestamp_seconds("second")).select(
        *TRACK_COLUMNS, "copies"
    )


def _compute_anchor_transitions(
    key: tuple, batches: Batches, watch_s: int, max_knots: float
) -> Batches:
    """Map each candidate start anchor of a `watch_s`-second bucket to the resulting end anchor."""
    mmsi, bucket = key
    transitions = {_EXPIRED_ANCHOR: _EXPIRED_ANCHOR}
    for batch in batches:
        points = to_points(batch)
        lookback_points, bucket_points = np.split(
            points, [np.searchsorted(points[:, 0], bucket * watch_s)]
        )
        if len(lookback_points):
            transitions = {
                start: start
                for start in [
                    _EXPIRED_ANCHOR,
                    *_find_terminal_anchors(transitions, lookback_points, max_knots),
                ]
            }
        if len(bucket_points):
            next_anchors = {
                anchor: _scan_points(anchor, bucket_points, max_knots)[1]
                for anchor in set(transitions.values())
            }
            transitions = {
                start: next_anchors[anchor] for start, anchor in transitions.items()
            }
    yield pa.RecordBatch.from_pylist(
        [
            {"mmsi": mmsi, "watch": bucket, "start": start, "end": end}
            for start, end in transitions.items()
        ]
    )


def _resolve_anchors(key: tuple, batches: Batches) -> Batches:
    """Chain one vessel's transitions in bucket order to resolve each bucket's start anchor."""
    anchor = _EXPIRED_ANCHOR
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, bucket_rows in groupby(rows, itemgetter("watch")):
        transitions = {tuple(row["start"]): tuple(row["end"]) for row in bucket_rows}
        start = anchor if anchor in transitions else _EXPIRED_ANCHOR
        yield pa.record_batch({"mmsi": [key[0]], "watch": [bucket], "anchor": [start]})
        anchor = transitions[start]


def _filter_bucket(key: tuple, batches: Batches, max_knots: float) -> Batches:
    """Drop GPS jumps from a bucket whose first row holds its start anchor."""
    anchor = None
    for batch in batches:
        if anchor is None:
            anchor = tuple(batch["anchor"][0].as_py())
            batch = batch.slice(1)
        if len(batch):
            keep_mask, anchor = _scan_points(anchor, to_points(batch), max_knots)
            yield batch.filter(keep_mask)


def _scan_points(
    anchor: Anchor, points: np.ndarray, max_knots: float
) -> tuple[np.ndarray, Anchor]:
    """Return the mask of points to keep and the new anchor, accepting each run of reachable points at once."""
    run_ends = _find_run_ends(points, max_knots)
    keep_mask = np.zeros(len(points), dtype=bool)
    offset = 0
    while (
        run_start := _find_first_reachable(anchor, points, offset, max_knots)
    ) is not None:
        run_end = run_ends[np.searchsorted(run_ends, run_start)]
        keep_mask[run_start : run_end + 1] = True
        anchor = tuple(points[run_end])
        offset = run_end + 1
    return keep_mask, anchor


def _find_terminal_anchors(
    anchors: dict, points: np.ndarray, max_knots: float
) -> list[Anchor]:
    """Return the existing anchors and the points from which no later point is reachable."""
    candidates = [(anchor, 0) for anchor in anchors]
    candidates += [
        (tuple(points[run_end]), run_end + 1)
        for run_end in _find_run_ends(points, max_knots)
    ]
    return [
        anchor
        for anchor, offset in candidates
        if _find_first_reachable(anchor, points, offset, max_knots) is None
    ]


def _find_run_ends(points: np.ndarray, max_knots: float) -> np.ndarray:
    """Return the indices of points whose immediate successor is unreachable, plus the last index."""
    return np.flatnonzero(
        np.append(~is_reachable(points[:-1], points[1:], max_knots), True)
    )


def _find_first_reachable(
    anchor: Anchor, points: np.ndarray, offset: int, max_knots: float
) -> int | None:
    """Find the first reachable index from `offset`, searching in growing blocks since it is almost always nearby."""
    origin, block_size = np.array(anchor), 32
    while offset < len(points):
        reachable = is_reachable(
            origin, points[offset : offset + block_size], max_knots
        )
        if reachable.any():
            return offset + int(reachable.argmax())
        offset = offset + block_size
        block_size = block_size * 4
    return None
