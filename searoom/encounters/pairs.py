"""Encounter detection on clean tracks: close frames, per-minute aggregates, pair summaries and closest approaches.

A *frame* is a pair of nearby pings from two different vessels in the same clock minute.
Each step runs independently within the groups defined by its `group_cols`, such as an area.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.functions.clock import (
    clock_minute,
    time_midpoint,
    minute_start,
    seconds_between,
)
from searoom.functions.columns import (
    ColumnOrName,
    as_column,
    literal_rows,
    weighted_mean,
)
from searoom.functions.geo import mid_latitude, mid_longitude
from searoom.operators.pair_join import SkewConfig, pairs_within
from searoom.operators.ranking import top_n_per_group

PAIR_KEY = ["mmsi_a", "mmsi_b"]
FRAME_PING_COLUMNS = ("ts_a", "ts_b", "lat_a", "lon_a", "lat_b", "lon_b")
FRAME_COLUMNS = (*PAIR_KEY, "t_min", *FRAME_PING_COLUMNS, "sog_a", "sog_b", "dist_m")
MINUTE_COLUMNS = (
    *PAIR_KEY,
    "t_min",
    "frames",
    "min_dist_m",
    "mean_sog_a",
    "mean_sog_b",
)
SUMMARY_COLUMNS = (*PAIR_KEY, "min_dist_m", "close_minutes", "mean_sog_a", "mean_sog_b")

# Means are rounded to this many decimals before comparison so that results do not depend on Spark's
# floating-point summation order.
COMPARISON_DECIMALS = 9


def with_minute(tracks: DataFrame) -> DataFrame:
    """Add t_min, the clock minute of each ping."""
    return tracks.withColumn("t_min", clock_minute("ts"))


def close_frames(
    tracks: DataFrame,
    close_m: float,
    group_cols: Sequence[str] = (),
    skew_config: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Return all frames closer than `close_m`, with `copies` counting the repeats due to duplicate pings."""
    frames = pairs_within(
        with_minute(tracks), close_m, ["t_min", *group_cols], crowding=skew_config
    )
    return frames.withColumn("copies", frame_weight())


def frame_weight() -> Column:
    """Return a frame's weight: the product of its two pings' duplicate counts."""
    return F.col("copies_a") * F.col("copies_b")


def pair_minutes(frames: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate by pair and minute: frame count, minimum distance and frame-weighted mean speeds."""
    return frames.groupBy(*group_cols, *PAIR_KEY, "t_min").agg(
        F.sum("copies").alias("frames"),
        F.min("dist_m").alias("min_dist_m"),
        *(
            weighted_mean(f"sog_{side}", "copies").alias(f"mean_sog_{side}")
            for side in "ab"
        ),
    )


def merge_pair_minutes(partial_aggs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial `pair_minutes` aggregates computed from different subsets of each minute's frames."""
    return partial_aggs.groupBy(*group_cols, *PAIR_KEY, "t_min").agg(
        F.sum("frames").alias("frames"),
        F.min("min_dist_m").alias("min_dist_m"),
        *(
            weighted_mean(f"mean_sog_{side}", "frames").alias(f"mean_sog_{side}")
            for side in "ab"
        ),
    )


def summarise_pairs(
    minute_stats: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each pair's close minutes, consecutive or not, weighting all minutes equally.

    closest_minute is the earliest minute with the minimum distance. Its window has one row per minute,
    and Spark prunes the window when that column is unused.
    """
    is_closest = F.col("min_dist_m") == F.min("min_dist_m").over(
        Window.partitionBy(*group_cols, *PAIR_KEY)
    )
    flagged = minute_stats.withColumn(
        "closest_minute", F.when(is_closest, F.col("t_min"))
    )
    return flagged.groupBy(*group_cols, *PAIR_KEY).agg(
        F.min("min_dist_m").alias("min_dist_m"),
        F.count("*").alias("close_minutes"),
        *(F.avg(f"mean_sog_{side}").alias(f"mean_sog_{side}") for side in "ab"),
        F.sum("frames").alias("frames"),
        minute_start(F.min("t_min")).alias("start_ts"),
        minute_start(F.max("t_min") + 1).alias("end_ts"),
        F.min("closest_minute").alias("closest_minute"),
    )


def slower_mean_knots() -> Column:
    """Return the mean speed of a summarised pair's slower vessel, rounded for comparison."""
    return F.round(F.least("mean_sog_a", "mean_sog_b"), COMPARISON_DECIMALS)


def meets_encounter_thresholds(
    min_minutes: Column | float, max_minutes: Column | float, min_knots: Column | float
) -> Column:
    """Check that a summarised pair's close_minutes is in range and both mean speeds are at least `min_knots`."""
    return F.col("close_minutes").between(min_minutes, max_minutes) & (
        slower_mean_knots() >= min_knots
    )


def qualifies(study: Study = DEFAULT_STUDY) -> Column:
    """Check that a summarised pair meets the study's encounter thresholds."""
    return meets_encounter_thresholds(
        study.min_close_minutes, study.max_close_minutes, study.min_mean_knots
    )


def closest_moments(
    pairs: DataFrame,
    tracks: DataFrame,
    close_m: float,
    group_cols: Sequence[str] = (),
    skew_config: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Find the time and position of closest approach for each of the given summarised pairs.

    Carrying a whole frame through the aggregations would force Spark to sort all frames. Instead, the
    pair join is rerun for just the closest minute of each selected pair.
    """
    closest_minutes = pairs.select(
        *group_cols, *PAIR_KEY, "close_minutes", F.col("closest_minute").alias("t_min")
    )
    vessels = (
        explode_by_vessel(closest_minutes)
        .drop("side", "partner")
        .withColumnsRenamed({"mmsi_a": "lower", "mmsi_b": "higher"})
    )
    pings = with_minute(tracks).join(vessels, [*group_cols, "mmsi", "t_min"])
    frames = pairs_within(
        pings, close_m, vessels.drop("mmsi").columns, crowding=skew_config
    )
    return top_n_per_group(
        frames, [*group_cols, *PAIR_KEY], ["dist_m", *FRAME_PING_COLUMNS], 1, "place"
    ).select(
        *group_cols,
        *PAIR_KEY,
        time_midpoint("ts_a", "ts_b").alias("moment_ts"),
        "ts_a",
        "ts_b",
        F.abs(seconds_between("ts_a", "ts_b")).cast("long").alias("gap_s"),
        *FRAME_PING_COLUMNS[2:],
        mid_latitude("lat_a", "lat_b").alias("mid_lat"),
        mid_longitude("lon_a", "lon_b").alias("mid_lon"),
        "dist_m",
        "close_minutes",
    )


def with_episodes(minute_stats: DataFrame) -> DataFrame:
    """Add episode_no, which numbers each pair's runs of consecutive close minutes starting at 1.

    A pair has at most one row per minute, which bounds the window size regardless of ping volume.
    """
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("t_min")
    is_consecutive = F.lag("t_min").over(pair_window).eqNullSafe(F.col("t_min") - 1)
    return (
        minute_stats.withColumn("_starts", ~is_consecutive)
        .withColumn("episode_no", F.count_if("_starts").over(pair_window))
        .drop("_starts")
    )


def summarise_episodes(
    minute_stats: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise each run of a pair's consecutive close minutes and check it against the encounter thresholds."""
    return summarise_pairs(with_episodes(minute_stats), ["episode_no"]).select(
        *PAIR_KEY,
        "start_ts",
        "end_ts",
        "close_minutes",
        "min_dist_m",
        "mean_sog_a",
        "mean_sog_b",
        "episode_no",
        qualifies(study).alias("qualifies"),
    )


def explode_by_vessel(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per vessel, adding `side` ("a" or "b"), `mmsi` and `partner`."""
    sides = [
        (side, F.col(f"mmsi_{side}"), F.col(f"mmsi_{other_side}"))
        for side, other_side in ("ab", "ba")
    ]
    return pairs.select("*", literal_rows(["side", "mmsi", "partner"], sides))


def value_for_side(side: str, value: ColumnOrName) -> Column:
    """Return `value` for `explode_by_vessel` rows on the given side, and null otherwise."""
    return F.when(F.col("side") == side, as_column(value))
