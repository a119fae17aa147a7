"""Data quality metrics for vessel positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, UNKNOWN, Study
from searoom.functions.clock import SECONDS_PER_HOUR, time_bucket
from searoom.operators.copies import expand_duplicates
from searoom.operators.sequences import with_run_number
from searoom.tracks.steps import (
    TRACK_ORDER,
    is_jump,
    steps_with_ship_type,
    to_tracks,
    with_steps,
)

# An MMSI is flagged as shared in an hour if jumps longer than LEAP_KM reach both the minimum count
# and the minimum fraction of its pings.
LEAP_KM = 5.0
MIN_LEAPS = 5
MIN_LEAP_FRACTION = 0.25

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of the quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def gps_quality(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute each vessel's GPS jump rate, maximum jump distance and longest run of consecutive jumps."""
    steps = with_steps(to_tracks(pings)).select(
        "mmsi",
        *TRACK_ORDER,
        "copies",
        F.when(is_jump(study), F.col("step_km")).alias("jump_km"),
    )
    # A run of jumps ends after any non-jump row, or after a jump that has duplicates.
    is_run_end = F.col("jump_km").isNull() | (F.col("copies") > 1)
    runs = (
        with_run_number(steps, ["mmsi"], is_run_end, "ends", order=TRACK_ORDER)
        .groupBy("mmsi", F.col("ends") - is_run_end.cast("long"))
        .agg(
            F.sum("copies").alias("pings"),
            F.count("jump_km").alias("jumps"),
            F.max("jump_km").alias("jump_km"),
        )
    )
    return runs.groupBy("mmsi").agg(
        F.sum("pings").alias("pings"),
        F.sum("jumps").alias("jumps"),
        (F.sum("jumps") / F.sum("pings")).alias("jump_share"),
        F.max("jump_km").alias("longest_jump_km"),
        F.max("jumps").alias("longest_run"),
    )


def shared_id_hours(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Find hours in which frequent long jumps indicate that two vessels share an MMSI."""
    steps = with_steps(to_tracks(pings, ["vessel_name"]), tie_break=["vessel_name"])
    leap_km = F.when(is_jump(study) & (F.col("step_km") > LEAP_KM), F.col("step_km"))
    hour_ts = F.timestamp_seconds(
        time_bucket("ts", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    ).alias("hour_ts")
    stats_by_name = steps.groupBy("mmsi", hour_ts, "vessel_name").agg(
        F.sum("copies").alias("pings"),
        F.count(leap_km).alias("leaps"),
        F.sum(leap_km).alias("leap_km"),
    )
    hourly_stats = stats_by_name.groupBy("mmsi", "hour_ts").agg(
        F.sum("pings").alias("pings"),
        F.sum("leaps").alias("leaps"),
        F.try_divide(F.sum("leap_km"), F.sum("leaps")).alias("mean_leap_km"),
        F.count("vessel_name").alias("name_variants"),
    )
    leap_count = F.col("leaps")
    return hourly_stats.filter(
        (leap_count >= MIN_LEAPS) & (leap_count >= F.col("pings") * MIN_LEAP_FRACTION)
    )


def speed_quantiles(pings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of reported and implied speed per ship type."""
    implied_speed = F.when(F.col("dt_hours") > 0, F.col("implied_knots"))
    speeds = steps_with_ship_type(pings).select(
        F.coalesce("ship_type", F.lit(UNKNOWN)).alias("ship_type"),
        F.col("sog").alias("reported"),
        implied_speed.alias("implied"),
        "copies",
    )
    unpivoted = expand_duplicates(speeds).unpivot(
        "ship_type", ["reported", "implied"], "measure", "knots"
    )
    quantiles = F.percentile_approx(
        "knots", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        unpivoted.filter(F.col("knots").isNotNull())
        .groupBy("ship_type", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
