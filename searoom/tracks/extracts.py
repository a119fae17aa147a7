"""Track extracts for inspection and display: requested time windows and daily polylines."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.feed.screening import period_bounds
from searoom.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_day,
)
from searoom.operators.range_join import range_join, time_span
from searoom.tracks.steps import TRACK_COLUMNS


def extract_requested_tracks(
    requests: DataFrame, tracks: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """For each request, return the vessel's pings within window_minutes of centre_ts, with their offset_s."""
    half_window_s = F.coalesce(
        F.col("window_minutes").cast("long") * SECONDS_PER_MINUTE,
        F.lit(study.track_reach_s),
    )
    requested_span = time_span(
        "centre_ts", half_window_s, half_window_s, SECONDS_PER_HOUR
    )
    # Tracks only cover the study period, so clamp to it to avoid exploding a huge window into empty hourly buckets.
    start, end = map(F.unix_micros, period_bounds(study))
    clamped_span = replace(
        requested_span,
        low=F.greatest(requested_span.low, start),
        high=F.least(requested_span.high, end),
    )
    matched_pings = range_join(
        requests.filter(F.col("centre_ts").isNotNull()),
        tracks,
        [clamped_span],
        ["mmsi"],
    )
    offset_s = seconds_between("centre_ts", "ts").alias("offset_s")
    return matched_pings.select("request_id", *TRACK_COLUMNS, offset_s, "copies")


def polyline(axes: Sequence[str]) -> Column:
    """Aggregate positions into a time-ordered array of coordinate pairs, in the axis order given by `axes`.

    Duplicates are expanded only after the points have been collected and sorted.
    """
    points = F.sort_array(F.collect_list(F.struct("ts", "lat", "lon", "copies")))

    def expand_point(point: Column) -> Column:
        return F.array_repeat(
            F.array(*(point[axis] for axis in axes)), point["copies"].cast("int")
        )

    return F.flatten(F.transform(points, expand_point))


def daily_polylines(tracks: DataFrame) -> DataFrame:
    """Build one [lat, lon] polyline per vessel and UTC day, with its point count and endpoints."""
    position = F.struct("ts", "lat", "lon")
    endpoints = {"start": F.min(position), "end": F.max(position)}
    return tracks.groupBy("mmsi", utc_day("ts").alias("ping_day")).agg(
        F.sum("copies").alias("points"),
        *(
            point[name].alias(f"{prefix}_{name}")
            for prefix, point in endpoints.items()
            for name in ("ts", "lat", "lon")
        ),
        polyline(["lat", "lon"]).alias("coordinates"),
    )
