"""Run the detection under several rule sets at once, at close to the cost of a single run.

Each ping remains a single row with a bitmask of the variants that include it, and is compared with its
predecessor in each of them. The proximity join runs once; only pair minutes are replicated per variant.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searoom.config import Study
from searoom.encounters import pairs
from searoom.functions.clock import SECONDS_PER_HOUR, time_bucket
from searoom.operators.once import with_columns_no_pushdown
from searoom.operators.sizing import repartition_by_row_count
from searoom.storage.scratch import materialize
from searoom.tracks.steps import TRACK_COLUMNS, TRACK_ORDER, is_jump_from, to_tracks

_MAX_VARIANTS = 31
_SORT_COLUMNS = (*TRACK_ORDER, "admitted_by")
_VESSEL_HOUR_KEYS = ("mmsi", "hour")


@dataclass(frozen=True, eq=False)
class Variant:
    """The ping filter for one detection run, and whether that run removes GPS jumps."""

    admits: Column
    removes_jumps: bool = True


def pairs_by_variant(
    pings: DataFrame, variants: Sequence[Variant], study: Study
) -> DataFrame:
    """Return the pair summary for each variant. The `variant` column holds its index in `variants`."""
    if len(variants) > _MAX_VARIANTS:
        raise ValueError(f"At most {_MAX_VARIANTS} variants can run together")
    frames = pairs.close_frames(
        _build_shared_tracks(pings, variants, study), study.close_m
    )
    tagged_frames = frames.withColumn(
        "variants", F.col("variants_a").bitwiseAND(F.col("variants_b"))
    )
    partial_minutes = materialize(
        pairs.pair_minutes(tagged_frames.filter(F.col("variants") != 0), ["variants"]),
        "minutes",
    )
    minutes = (
        repartition_by_row_count(
            partial_minutes, pairs.PAIR_KEY, partial_minutes.count() * len(variants)
        )
        .withColumn("variant", F.explode(F.lit(list(range(len(variants))))))
        .filter(F.getbit("variants", "variant") == 1)
    )
    return pairs.summarise_pairs(
        pairs.merge_pair_minutes(minutes, ["variant"]), ["variant"]
    )


def _build_shared_tracks(
    pings: DataFrame, variants: Sequence[Variant], study: Study
) -> DataFrame:
    """Build clean tracks with a `variants` bitmask of the variants each row belongs to."""
    variants_by_bit = {1 << index: variant for index, variant in enumerate(variants)}
    admitted_by = F.col("admitted_by")
    copies = F.col("copies")
    variant_mask = sum(
        F.when(variant.admits, bit).otherwise(0)
        for bit, variant in variants_by_bit.items()
    )
    tagged_pings = with_columns_no_pushdown(
        pings, {"admitted_by": variant_mask}
    ).filter(admitted_by != 0)
    tracks = materialize(to_tracks(tagged_pings, ["admitted_by"]), "admitted")

    # Drop a ping's first copy only in variants that flag it as a GPS jump and have jump removal enabled.
    removal_mask = F.col("jumps").bitwiseAND(
        sum(bit for bit, variant in variants_by_bit.items() if variant.removes_jumps)
    )
    copies_by_mask = F.array(
        F.struct((admitted_by - removal_mask).alias("variants"), copies),
        F.struct(removal_mask.alias("variants"), (copies - 1).alias("copies")),
    )
    shared_tracks = _with_jump_mask(tracks, list(variants_by_bit), study).select(
        *TRACK_COLUMNS, F.inline(copies_by_mask)
    )
    return materialize(
        shared_tracks.filter((F.col("variants") != 0) & (copies > 0)), "tracks"
    )


def _with_jump_mask(tracks: DataFrame, bits: Sequence[int], study: Study) -> DataFrame:
    """Add `jumps` to materialized tracks: a bitmask of the variants in which the row jumps from its predecessor.

    Each vessel-hour is evaluated independently. Only rows that are first or last in their hour for some
    variant are then compared across hours, so no task sorts the full track of a high-volume vessel.
    """
    admitted_by = F.col("admitted_by")
    first_in_hour_mask = F.col("opens")
    hour_window = Window.partitionBy(*_VESSEL_HOUR_KEYS)
    following_window = hour_window.orderBy(*map(F.desc, _SORT_COLUMNS)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_in_hour_mask = admitted_by.bitwiseAND(
        F.bitwise_not(
            F.coalesce(F.bit_or(admitted_by).over(following_window), F.lit(0))
        )
    )
    hourly_tracks = repartition_by_row_count(
        tracks.withColumn("hour", time_bucket("ts", SECONDS_PER_HOUR)),
        _VESSEL_HOUR_KEYS,
        tracks.count(),
    )
    jump_mask = _variant_mask_where(
        lambda predecessor: is_jump_from(predecessor, study)
    )
    flagged_tracks = _with_predecessors(
        hourly_tracks.withColumn("closes", last_in_hour_mask), hour_window, bits
    ).select(
        *tracks.columns,
        "closes",
        _variant_mask_where(F.isnull).alias("opens"),
        jump_mask.alias("jumps"),
    )
    flagged_tracks = materialize(flagged_tracks, "judged")
    boundary_rows = _with_predecessors(
        flagged_tracks.filter(first_in_hour_mask.bitwiseOR(F.col("closes")) != 0),
        Window.partitionBy("mmsi"),
        bits,
    )
    first_rows = boundary_rows.filter(first_in_hour_mask != 0).withColumn(
        "jumps", F.col("jumps") + jump_mask.bitwiseAND(first_in_hour_mask)
    )
    return (
        flagged_tracks.filter(first_in_hour_mask == 0)
        .unionByName(first_rows.select(*flagged_tracks.columns))
        .drop("opens", "closes")
    )


def _with_predecessors(
    tracks: DataFrame, window: WindowSpec, bits: Sequence[int]
) -> DataFrame:
    """Add `previous` (the preceding row in the window) and `origins` (the preceding row in each variant)."""
    ordered_window = window.orderBy(*_SORT_COLUMNS)
    ping = F.struct("ts", "lat", "lon", "admitted_by")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_predecessor(bit: int) -> Column:
        variant_ping = F.when(F.col("admitted_by").bitwiseAND(bit) != 0, ping)
        return F.struct(
            F.lit(bit).alias("bit"),
            F.last(variant_ping, ignorenulls=True).over(preceding_window).alias("ping"),
        )

    return tracks.withColumns(
        {
            "previous": F.lag(ping).over(ordered_window),
            "origins": F.array(*map(get_predecessor, bits)),
        }
    )


def _variant_mask_where(predicate: Callable[[Column], Column]) -> Column:
    """Return a bitmask of the variants that include the row and in which its predecessor satisfies `predicate`."""
    admitted_by = F.col("admitted_by")
    previous = F.col("previous")
    per_variant_mask = F.aggregate(
        "origins",
        F.lit(0),
        lambda acc, predecessor: acc
        + F.when(predicate(predecessor["ping"]), predecessor["bit"]).otherwise(0),
    )
    # Fast path: most rows have the same predecessor in all their variants, so evaluate the predicate only once.
    has_shared_predecessor = (
        previous["admitted_by"].bitwiseAND(admitted_by) == admitted_by
    )
    shared_mask = F.when(predicate(previous), admitted_by).otherwise(0)
    return F.when(has_shared_predecessor, shared_mask).otherwise(
        per_variant_mask.bitwiseAND(admitted_by)
    )
