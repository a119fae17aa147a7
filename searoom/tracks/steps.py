"""Compute steps between a vessel's consecutive pings and detect GPS jumps.

A *track table* has the columns mmsi, ts, lat, lon, sog and copies, the number of identical pings that a
row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.functions.clock import SECONDS_PER_HOUR, seconds_between
from searoom.functions.columns import finite_or_null
from searoom.functions.geo import KM_PER_NM, distance_km
from searoom.operators.copies import collapse_duplicates
from searoom.operators.once import with_columns_no_pushdown
from searoom.operators.range_join import broadcast_if_small
from searoom.operators.sequences import (
    lag_across_chunks,
    lag_within_chunks,
    with_previous,
)
from searoom.storage.scratch import materialize, scratch_folder

# Track sort key. Sorting by all four columns makes results independent of arrival order.
TRACK_ORDER = ("ts", "lat", "lon", "sog")
TRACK_COLUMNS = ("mmsi", *TRACK_ORDER)

_POSITION = ("ts", "lat", "lon")


def to_tracks(pings: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Collapse duplicate pings into a track table, keeping `extra_cols`."""
    return collapse_duplicates(pings, [*TRACK_COLUMNS, *extra_cols])


def with_steps(
    tracks: DataFrame,
    partition_cols: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    look_back: Sequence[str] = (),
) -> DataFrame:
    """Add the step from the previous ping to the first occurrence of each row.

    The new columns are prev_ts, prev_lat, prev_lon, dt_hours, step_km and implied_knots. Tracks are
    partitioned by `partition_cols` and mmsi. `tie_break` orders rows that tie on TRACK_ORDER, and
    `look_back` lists additional columns to lag.
    """
    order_cols = [*TRACK_ORDER, *tie_break]
    return _with_step_metrics(
        with_previous(
            tracks, [*partition_cols, "mmsi"], order_cols, [*_POSITION, *look_back]
        )
    )


def with_steps_including_duplicates(
    tracks: DataFrame, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Like `with_steps`, but add a separate row with a zero-length step for a ping's duplicates."""
    tracks = materialize(tracks, "tracks")
    first_occurrences = with_steps(tracks, tie_break=tie_break).withColumn(
        "copies", F.lit(1).cast("long")
    )
    duplicates = tracks.filter(F.col("copies") > 1).withColumns(
        {
            "copies": F.col("copies") - 1,
            **{f"prev_{name}": F.col(name) for name in _POSITION},
        }
    )
    return first_occurrences.unionByName(_with_step_metrics(duplicates))


def is_jump(study: Study = DEFAULT_STUDY) -> Column:
    """Return whether a step's implied speed exceeds `study.max_knots`."""
    return F.col("implied_knots") > study.max_knots


def is_jump_from(origin: Column, study: Study = DEFAULT_STUDY) -> Column:
    """Return whether the step from `origin`, a (ts, lat, lon) struct, is a jump. False if `origin` is null."""
    step_km = distance_km(origin["lat"], origin["lon"], "lat", "lon")
    return (
        _speed_knots(step_km, seconds_between(origin["ts"], "ts") / SECONDS_PER_HOUR)
        > study.max_knots
    )


def drop_jumps(
    steps: DataFrame, study: Study = DEFAULT_STUDY, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the track table without pings whose incoming step is a jump.

    Only a row's first occurrence can be a jump, since its duplicates have zero elapsed time. Rows with
    copies = 0, which callers add to supply lag values, are also dropped.
    """
    adjusted = with_columns_no_pushdown(
        steps, {"copies": F.col("copies") - is_jump(study).cast("long")}
    )
    return adjusted.filter(F.col("copies") > 0).select(
        *extra_cols, *TRACK_COLUMNS, "copies"
    )


def clean_tracks(
    pings: DataFrame, study: Study = DEFAULT_STUDY, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a track table from pings and remove GPS jumps.

    Each ping is checked once against the previous ping, even if that one is dropped. As a result, the
    ping after an isolated spike is also dropped, while the interior of a displaced run is kept.
    """
    return drop_jumps(
        with_steps(to_tracks(pings, partition_cols), partition_cols),
        study,
        partition_cols,
    )


def store_clean_tracks(
    pings: DataFrame, study: Study = DEFAULT_STUDY, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Materialize the equivalent of `clean_tracks` as a scratch table, sorting the full input only once.

    The first write checks all pings except the first per vessel and hour, which is stored with kept = 0.
    Those few pings are then checked against the stored hour-boundary rows and appended.
    """
    spark = pings.sparkSession
    lag_args = ([*partition_cols, "mmsi"], TRACK_ORDER, _POSITION)
    path = scratch_folder(spark, "tracks")
    valid_copies = F.col("copies") - is_jump(study).cast("long")

    def append_and_reload(lagged: DataFrame, kept_count: Column) -> DataFrame:
        df = _with_step_metrics(lagged).select(
            *partition_cols,
            *TRACK_COLUMNS,
            "copies",
            "_opens",
            "_closes",
            kept_count.alias("kept"),
        )
        df.write.mode("append").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    lagged_chunks = lag_within_chunks(to_tracks(pings, partition_cols), *lag_args)
    stored = append_and_reload(
        lagged_chunks, F.when(F.col("_opens"), 0).otherwise(valid_copies)
    )
    stored = append_and_reload(lag_across_chunks(stored, *lag_args), valid_copies)
    return stored.filter(F.col("kept") > 0).select(
        *partition_cols, *TRACK_COLUMNS, F.col("kept").alias("copies")
    )


def steps_with_ship_type(pings: DataFrame) -> DataFrame:
    """Return each ping's step and declared ship_type, with duplicates in separate rows."""
    return with_steps_including_duplicates(
        to_tracks(pings, ["ship_type"]), tie_break=["ship_type"]
    )


def filter_by_type_speed_limits(
    pings: DataFrame, speed_limits: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Keep steps within the highest speed limit for their ship type, falling back to `study.max_knots`."""
    max_limits = speed_limits.groupBy("ship_type").agg(
        F.max(finite_or_null("max_knots")).alias("listed")
    )
    return (
        steps_with_ship_type(pings)
        .join(broadcast_if_small(max_limits), "ship_type", "left")
        .withColumn("ceiling_knots", F.coalesce("listed", F.lit(study.max_knots)))
        .filter(F.col("implied_knots") <= F.col("ceiling_knots"))
        .select(*TRACK_COLUMNS, "ship_type", "implied_knots", "ceiling_knots", "copies")
    )


def _with_step_metrics(lagged: DataFrame) -> DataFrame:
    deltas = {
        "dt_hours": seconds_between("prev_ts", "ts") / SECONDS_PER_HOUR,
        "step_km": distance_km("prev_lat", "prev_lon", "lat", "lon"),
    }
    return lagged.withColumns(deltas).withColumn(
        "implied_knots", _speed_knots(F.col("step_km"), F.col("dt_hours"))
    )


def _speed_knots(km: Column, hours: Column) -> Column:
    return F.when(hours > 0, km / hours / KM_PER_NM).otherwise(0.0)
