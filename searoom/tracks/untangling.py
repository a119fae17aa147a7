"""Split the pings of a shared MMSI into one track per vessel.

Within each hour, a ping extends the nearest reachable *strand* (tracklet) or starts a new one. An MMSI's
strands, typically a few per hour, are then merged into tracks. Position is a weak signal after a reporting
gap, so vessels are then matched by name. Every step in a resulting track is physically feasible.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searoom.config import DEFAULT_STUDY, Study
from searoom.functions.clock import SECONDS_PER_HOUR, time_bucket
from searoom.operators.ordered_groups import Batches, map_ordered_groups
from searoom.storage.scratch import materialize
from searoom.tracks.arrays import POINT_COLUMNS, is_reachable, distances_m
from searoom.tracks.reliability import shared_id_hours
from searoom.tracks.steps import TRACK_ORDER, to_tracks
from searoom.tracks.strands import spin_strands

# A strand directly continues a track if it starts within this time and distance of the track's end.
MAX_CONTINUATION_GAP_S = 600
MAX_CONTINUATION_DISTANCE_M = 4000
# Strands with fewer positions are treated as GPS noise unless they directly continue a track.
MIN_STRAND_POSITIONS = 3

_STRAND_KEYS = ["mmsi", "hour", "strand"]


def untangle_shared_ids(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return the track table, with track_no, for every MMSI flagged as shared in any hour."""
    shared_ids = materialize(
        shared_id_hours(pings, study).select("mmsi").distinct(), "shared-ids"
    )
    return untangle(pings.join(shared_ids, "mmsi", "left_semi"), study)


def untangle(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build a track table with track_no, numbered from 1 per MMSI and null for unmatched noise."""
    bucketed_tracks = to_tracks(pings, ["vessel_name"]).withColumns(
        {"hour": time_bucket("ts", SECONDS_PER_HOUR), "second": F.unix_seconds("ts")}
    )
    labelled_pings = map_ordered_groups(
        bucketed_tracks,
        ["mmsi", "hour"],
        [*TRACK_ORDER, "vessel_name"],
        partial(spin_strands, max_knots=study.max_knots),
        StructType(list(bucketed_tracks.schema)).add("strand", "long"),
    )
    labelled_pings = materialize(labelled_pings, "strands")
    point = F.array(*POINT_COLUMNS)
    strands = labelled_pings.groupBy(*_STRAND_KEYS).agg(
        F.min(point).alias("start"),
        F.max(point).alias("end"),
        F.count_distinct("second").alias("positions"),
        F.mode(F.upper(F.trim("vessel_name")), deterministic=True).alias("name"),
    )
    track_numbers = map_ordered_groups(
        strands.withColumn("reading", F.explode(F.lit([1, 2]))),
        ["mmsi"],
        ["reading", "start", "strand"],
        partial(_merge_strands_into_tracks, max_knots=study.max_knots),
        "mmsi long, hour long, strand long, track_no long",
    )
    return labelled_pings.join(track_numbers, _STRAND_KEYS).select(
        "mmsi", "track_no", *TRACK_ORDER, "vessel_name", "copies"
    )


@dataclass
class _Track:
    """Running state of one vessel's track: its last point, reported names and position count."""

    number: int
    end: list[float]
    names: set[str] = field(default_factory=set)
    positions: int = 0


def _merge_strands_into_tracks(
    key: tuple, batches: Batches, max_knots: float
) -> Batches:
    """Stream an MMSI's strands in two passes without buffering: find name conflicts, then assign tracks."""
    rows = (row for batch in batches for row in batch.to_pylist())
    passes = (strands for _, strands in groupby(rows, itemgetter("reading")))
    name_conflicts = _find_conflicting_names(next(passes))
    tracks = []
    for strand in next(passes):
        candidates = [
            track
            for track in tracks
            if track.names.isdisjoint(name_conflicts[strand["name"]])
        ]
        track = _find_best_track(strand, candidates, max_knots)
        if track is None and strand["positions"] >= MIN_STRAND_POSITIONS:
            tracks.append(track := _Track(len(tracks) + 1, strand["end"]))
        if track is not None:
            track.end = strand["end"]
            track.names |= {strand["name"]} - {None}
            track.positions += strand["positions"]
        track_no = pa.array([track and track.number], pa.int64())
        yield pa.record_batch(
            {name: [strand[name]] for name in _STRAND_KEYS} | {"track_no": track_no}
        )


def _find_conflicting_names(strands: Iterator[dict]) -> dict[str | None, set[str]]:
    """Map each name to the names that overlap it in time and therefore belong to other vessels."""
    name_conflicts, active_end_times = defaultdict(set), {}
    for strand in strands:
        if (name := strand["name"]) and strand["positions"] >= MIN_STRAND_POSITIONS:
            active_end_times = {
                other: end
                for other, end in active_end_times.items()
                if end > strand["start"][0]
            }
            for other in active_end_times.keys() - {name}:
                name_conflicts[name].add(other)
                name_conflicts[other].add(name)
            active_end_times[name] = max(
                strand["end"][0], active_end_times.get(name, -math.inf)
            )
    return name_conflicts


def _find_best_track(
    strand: dict, tracks: list[_Track], max_knots: float
) -> _Track | None:
    """Return the nearest track that the strand directly continues.

    Otherwise, unless the strand is noise, pick a reachable track by name match, then by position count.
    """
    track_ends = np.array([track.end for track in tracks]).reshape(
        -1, len(POINT_COLUMNS)
    )
    start = np.array(strand["start"])
    gap_s = start[0] - track_ends[:, 0]
    gap_m = distances_m(track_ends, start)
    is_feasible = (gap_s > 0) & is_reachable(track_ends, start, max_knots)
    match_idx = np.flatnonzero(
        is_feasible
        & (gap_s <= MAX_CONTINUATION_GAP_S)
        & (gap_m <= MAX_CONTINUATION_DISTANCE_M)
    )
    if len(match_idx):
        return tracks[match_idx[gap_m[match_idx].argmin()]]
    if strand["positions"] < MIN_STRAND_POSITIONS:
        return None
    feasible_tracks = compress(tracks, is_feasible)
    return max(
        feasible_tracks,
        key=lambda track: (strand["name"] in track.names, track.positions),
        default=None,
    )
