"""Resample vessel positions by interpolating between fixes that are close in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.clock import SECONDS_PER_MINUTE
from searoom.functions.geo import wrap_degrees
from searoom.operators.sequences import with_previous

# Longer gaps between fixes cannot be interpolated reliably.
MAX_LEG_S = 300

_VALUES = ("lat", "lon", "sog")


def deduplicate_positions(tracks: DataFrame) -> DataFrame:
    """Keep one position per vessel and second, choosing the maximum by (lat, lon, sog)."""
    deduplicated = tracks.groupBy("mmsi", "ts").agg(
        F.max(F.struct(*_VALUES)).alias("fix")
    )
    return deduplicated.select("mmsi", "ts", "fix.*")


def to_legs(fixes: DataFrame) -> DataFrame:
    """Return mmsi, ts and the `leg` struct ending at each fix.

    A leg defines the vessel's position from first_s to last_s inclusive, in Unix seconds. After a gap
    longer than MAX_LEG_S, it covers only the second of the fix. Legs never overlap.
    """
    lagged = with_previous(fixes, ["mmsi"], ["ts"], ["ts", *_VALUES])
    start = F.unix_seconds("prev_ts")
    end = F.unix_seconds("ts")
    leg = F.struct(
        F.when(end - start <= MAX_LEG_S, start + 1).otherwise(end).alias("first_s"),
        end.alias("last_s"),
        *_VALUES,
        *(f"prev_{name}" for name in _VALUES),
    )
    return lagged.select("mmsi", "ts", leg.alias("leg"))


def interpolate_at(leg: Column, field_name: str, epoch_s: Column) -> Column:
    """Interpolate lat, lon or sog linearly within a leg, taking the shorter path across the antimeridian."""
    start = leg[f"prev_{field_name}"]
    end = leg[field_name]
    start_s = leg["first_s"] - 1
    fraction = (epoch_s - start_s) / (leg["last_s"] - start_s)
    if field_name == "lon":
        interpolated = wrap_degrees(start + wrap_degrees(end - start) * fraction)
    else:
        interpolated = start + (end - start) * fraction
    return F.when(epoch_s == leg["last_s"], end).otherwise(interpolated)


def resample(tracks: DataFrame, interval_s: int = SECONDS_PER_MINUTE) -> DataFrame:
    """Resample each vessel's position and speed to a common time grid, skipping times not covered by a leg."""
    leg, epoch_s = F.col("leg"), F.col("second")
    first_sample_s = F.ceil(leg["first_s"] / interval_s) * interval_s
    sample_times = F.when(
        first_sample_s <= leg["last_s"],
        F.sequence(first_sample_s, leg["last_s"], F.lit(interval_s)),
    )
    return (
        to_legs(deduplicate_positions(tracks))
        .withColumn("second", F.explode(sample_times))
        .select(
            "mmsi",
            F.timestamp_seconds(epoch_s).alias("ts"),
            *(interpolate_at(leg, name, epoch_s).alias(name) for name in _VALUES),
            (epoch_s != leg["last_s"]).alias("is_interpolated"),
        )
    )
