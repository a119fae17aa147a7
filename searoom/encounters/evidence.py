"""Analysis of both vessels' behaviour around an encounter's closest approach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters.pairs import (
    COMPARISON_DECIMALS,
    FRAME_COLUMNS,
    PAIR_KEY,
    explode_by_vessel,
    value_for_side,
)
from searoom.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    time_midpoint,
    seconds_between,
)
from searoom.functions.columns import sum_if
from searoom.functions.geo import angle_between, bearing, distance_m
from searoom.operators.copies import collapse_duplicates
from searoom.operators.pair_join import with_side_suffix
from searoom.operators.range_join import semi_join_on_cells, range_join, time_span
from searoom.operators.ranking import with_rank
from searoom.operators.sizing import repartition_by_row_count
from searoom.storage.scratch import materialize
from searoom.tracks.resampling import (
    MAX_LEG_S,
    deduplicate_positions,
    to_legs,
    interpolate_at,
)

# Course differences below the first threshold are overtaking; those above the second are head-on.
OVERTAKING_DEG = 22.5
HEAD_ON_DEG = 157.5

# Distances within this tolerance of the minimum are treated as ties.
DISTANCE_TOLERANCE_M = 0.001


def join_encounter_windows(
    encounters: DataFrame, df: DataFrame, before_s: int, after_s: int
) -> DataFrame:
    """Range-join both vessels' rows (mmsi, ts, ...) to the window around each moment_ts, adding pair and side."""
    vessels = explode_by_vessel(encounters.select(*PAIR_KEY, "moment_ts")).drop(
        "partner"
    )
    span = time_span("moment_ts", before_s, after_s, cell_s=before_s + after_s)
    return range_join(vessels, df, [span], ["mmsi"])


def prefilter_encounter_windows(
    encounters: DataFrame, df: DataFrame, before_s: int, after_s: int
) -> DataFrame:
    """Cheaply prefilter to a superset of the rows `join_encounter_windows` matches, without duplicating any."""
    span = time_span("moment_ts", before_s, after_s, cell_s=before_s + after_s)
    return semi_join_on_cells(explode_by_vessel(encounters), df, [span], ["mmsi"])


def get_frames_with_offsets(encounters: DataFrame, frames: DataFrame) -> DataFrame:
    """Return all frames for each encounter's pair, with offset_s relative to the closest approach."""
    offset_s = seconds_between("moment_ts", time_midpoint("ts_a", "ts_b")).alias(
        "offset_s"
    )
    encounter_times = encounters.select(*PAIR_KEY, "moment_ts")
    return frames.join(encounter_times, PAIR_KEY).select(
        *FRAME_COLUMNS, offset_s, "copies"
    )


def rank_by_dropout_asymmetry(
    encounters: DataFrame, pings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute `signal_retention` for each encounter and rank by descending asymmetry."""
    order_by = [
        F.round("asymmetry", COMPARISON_DECIMALS).desc_nulls_last(),
        "dist_m",
        *PAIR_KEY,
    ]
    return with_rank(signal_retention(encounters, pings, study), order_by, "pair_rank")


def signal_retention(
    encounters: DataFrame, pings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each vessel's after/before ping ratio (capped at 1) around moment_ts, and the pair's `asymmetry`.

    The pings must be unfiltered, otherwise a ship that simply stops would look like a signal dropout.
    """
    half_window_s = study.track_reach_s
    deduped_pings = collapse_duplicates(
        prefilter_encounter_windows(encounters, pings, half_window_s, half_window_s),
        ["mmsi", "ts"],
    )
    window_pings = join_encounter_windows(
        encounters, deduped_pings, half_window_s, half_window_s
    )
    is_after = F.col("ts") > F.col("moment_ts")
    count_exprs = {
        f"{phase}_{side}": sum_if(in_phase, value_for_side(side, "copies"))
        for side in "ab"
        for phase, in_phase in (("before", ~is_after), ("after", is_after))
    }
    retention_exprs = {
        f"retention_{side}": F.try_divide(
            F.least(f"after_{side}", f"before_{side}"), f"before_{side}"
        )
        for side in "ab"
    }
    ping_counts = window_pings.groupBy(*PAIR_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        encounters.select(*PAIR_KEY, "dist_m")
        .join(ping_counts, PAIR_KEY, "left")
        .fillna(0, list(count_exprs))
        .withColumns(retention_exprs)
        .withColumn("asymmetry", F.abs(F.col("retention_a") - F.col("retention_b")))
    )


def classify_manoeuvres(encounter_tracks: DataFrame) -> DataFrame:
    """Compute each encounter's approach angle and type, and both vessels' mean speeds before and after."""
    is_after = F.col("ts") > F.col("moment_ts")
    speeds, courses = {}, []
    for side in "ab":
        for phase, in_phase in (("before", ~is_after), ("after", is_after)):
            weight = F.when(in_phase, value_for_side(side, "copies"))
            speeds[f"sog_{phase}_{side}"] = F.sum(F.col("sog") * weight) / F.sum(weight)
        position = F.when(~is_after, value_for_side(side, F.struct("ts", "lat", "lon")))
        start, end = F.min(position), F.max(position)
        has_moved = (start["lat"] != end["lat"]) | (start["lon"] != end["lon"])
        courses.append(
            F.when(
                has_moved, bearing(start["lat"], start["lon"], end["lat"], end["lon"])
            )
        )

    angle = F.col("angle_deg")
    approach_type = (
        F.when(angle < OVERTAKING_DEG, "overtaking")
        .when(angle > HEAD_ON_DEG, "head_on")
        .when(angle.isNotNull(), "crossing")
    )
    return (
        encounter_tracks.groupBy(*PAIR_KEY)
        .agg(
            angle_between(*courses).alias("angle_deg"),
            *(speed.alias(name) for name, speed in speeds.items()),
        )
        .select(*PAIR_KEY, angle, approach_type.alias("approach"), *speeds)
    )


def compute_synchronized_approach(
    encounters: DataFrame, tracks: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find each pair's minimum distance around moment_ts, interpolating both positions to the same second."""
    padded_half_window_s = study.track_reach_s + MAX_LEG_S
    legs = to_legs(
        deduplicate_positions(
            prefilter_encounter_windows(
                encounters, tracks, padded_half_window_s, padded_half_window_s
            )
        )
    )
    overlaps = _find_leg_overlaps(encounters, legs, study.track_reach_s)
    # Aggregate per-second rows by minute on the fly. Only the earliest closest minute is expanded again.
    minute_stats = (
        _compute_distance_per_second(overlaps)
        .groupBy(*PAIR_KEY, "t_min")
        .agg(F.count("*").alias("seconds"), F.min("apart_m").alias("apart_m"))
    )
    is_closest = F.col("apart_m") <= F.col("sync_dist_m") + DISTANCE_TOLERANCE_M
    closest_minutes = (
        minute_stats.withColumn(
            "sync_dist_m", F.min("apart_m").over(Window.partitionBy(*PAIR_KEY))
        )
        .groupBy(*PAIR_KEY, "sync_dist_m")
        .agg(
            F.sum("seconds").alias("seconds_compared"),
            F.min(F.when(is_closest, F.col("t_min"))).alias("t_min"),
        )
    )
    closest_approaches = (
        _compute_distance_per_second(
            overlaps.join(closest_minutes, [*PAIR_KEY, "t_min"])
        )
        .groupBy(*PAIR_KEY, "seconds_compared", "sync_dist_m")
        .agg(
            F.timestamp_seconds(F.min(F.when(is_closest, F.col("second")))).alias(
                "sync_ts"
            )
        )
    )
    return (
        encounters.select(*PAIR_KEY, F.col("dist_m").alias("ping_dist_m"))
        .join(closest_approaches, PAIR_KEY, "left")
        .fillna({"seconds_compared": 0})
    )


def _compute_distance_per_second(overlaps: DataFrame) -> DataFrame:
    """Explode leg overlaps into one row per `second`, with the interpolated distance as `apart_m`."""
    positions = {
        f"{coord}_{side}": interpolate_at(F.col(f"leg_{side}"), coord, F.col("second"))
        for side in "ab"
        for coord in ("lat", "lon")
    }
    exploded = overlaps.withColumn("second", F.explode(F.sequence("from_s", "to_s")))
    return exploded.withColumns(positions).withColumn("apart_m", distance_m(*positions))


def _find_leg_overlaps(
    encounters: DataFrame, legs: DataFrame, half_window_s: int
) -> DataFrame:
    """Find the intervals (from_s, to_s) in which leg_a and leg_b overlap, split by t_min."""
    moment_s = F.unix_micros("moment_ts") / MICROS_PER_SECOND
    first_s = F.greatest("leg.first_s", F.ceil(moment_s) - half_window_s)
    last_s = F.least("leg.last_s", F.floor(moment_s) + half_window_s)
    minutes = F.sequence(
        F.floor(first_s / SECONDS_PER_MINUTE), F.floor(last_s / SECONDS_PER_MINUTE)
    )
    minute_start_s = F.col("t_min") * SECONDS_PER_MINUTE
    segments = (
        join_encounter_windows(
            encounters, legs, half_window_s, half_window_s + MAX_LEG_S
        )
        .withColumn("t_min", F.explode(F.when(first_s <= last_s, minutes)))
        .select(
            *PAIR_KEY,
            "t_min",
            "side",
            "leg",
            F.greatest(first_s, minute_start_s).alias("from_s"),
            F.least(last_s, minute_start_s + (SECONDS_PER_MINUTE - 1)).alias("to_s"),
        )
    )
    segments = materialize(segments, "legs")
    join_keys = [*PAIR_KEY, "t_min"]
    n_segments = segments.count()
    sides = (
        with_side_suffix(segments.filter(F.col("side") == side), side, join_keys)
        for side in "ab"
    )
    left, right = (
        repartition_by_row_count(side_df, join_keys, n_segments) for side_df in sides
    )
    overlap_bounds = {
        "from_s": F.greatest("from_s_a", "from_s_b"),
        "to_s": F.least("to_s_a", "to_s_b"),
    }
    joined = left.join(right.hint("merge"), join_keys).withColumns(overlap_bounds)
    return joined.filter(F.col("from_s") <= F.col("to_s"))
