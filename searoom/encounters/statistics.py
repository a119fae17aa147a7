"""Encounter aggregates by grid cell, by vessel, and by day and ship type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import COARSE_CELL_DEG, DEFAULT_STUDY, UNKNOWN, Study
from searoom.encounters.pairs import explode_by_vessel, qualifies, summarise_pairs
from searoom.functions.clock import clock_minute, utc_day
from searoom.functions.geo import grid_cells
from searoom.operators.pair_join import with_side_suffix
from searoom.operators.ranking import exact_median
from searoom.storage.scratch import materialize

# Label for subtotal rows across all days or all ship types.
ALL = "ALL"


def compute_hotspots(
    encounters: DataFrame, tracks: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the encounter count and rate per 1,000 vessel minutes for each coarse grid cell."""
    cell_key = ["lat_cell", "lon_cell"]
    traffic = (
        tracks.withColumns(grid_cells(COARSE_CELL_DEG))
        .groupBy(*cell_key)
        .agg(F.count_distinct("mmsi", clock_minute("ts")).alias("vessel_minutes"))
    )
    encounter_stats = (
        encounters.withColumns(grid_cells(COARSE_CELL_DEG, "mid_lat", "mid_lon"))
        .groupBy(*cell_key)
        .agg(
            F.count("*").alias("encounters"),
            F.count_if(F.col("dist_m") < study.collision_m).alias("collisions"),
            F.min("dist_m").alias("min_dist_m"),
        )
    )
    return (
        traffic.join(encounter_stats, cell_key, "full")
        .fillna(0, ["vessel_minutes", "encounters", "collisions"])
        .withColumn(
            "per_1000_minutes",
            F.try_divide(F.col("encounters") * 1000.0, "vessel_minutes"),
        )
    )


def build_vessel_profiles(
    tracks: DataFrame,
    pair_minutes: DataFrame,
    vessel_names: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return each vessel's active minutes, close-approach minutes, partner counts and closest partner."""
    pair_minutes = materialize(pair_minutes, "pair-minutes")
    active_minutes = tracks.groupBy("mmsi").agg(
        F.count_distinct(clock_minute("ts")).alias("active_minutes")
    )
    close_minutes = (
        explode_by_vessel(pair_minutes)
        .groupBy("mmsi")
        .agg(F.count_distinct("t_min").alias("close_minutes"))
    )
    closest_partner = F.min(F.when(qualifies(study), F.struct("min_dist_m", "partner")))
    partner_stats = (
        explode_by_vessel(summarise_pairs(pair_minutes))
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("partners"),
            F.count_if(qualifies(study)).alias("qualifying_partners"),
            closest_partner["partner"].alias("closest_mmsi"),
            closest_partner["min_dist_m"].alias("min_dist_m"),
        )
    )
    return (
        vessel_names.join(active_minutes, "mmsi", "right")
        .join(close_minutes, "mmsi", "left")
        .join(partner_stats, "mmsi", "left")
        .fillna(
            {
                "vessel_name": UNKNOWN,
                "close_minutes": 0,
                "partners": 0,
                "qualifying_partners": 0,
            }
        )
    )


def rollup_by_day_and_type(
    encounters: DataFrame, ship_types: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate encounters by day and ship type pair, with subtotals and the exact median distance."""
    for side in "ab":
        side_types = with_side_suffix(ship_types.select("mmsi", "ship_type"), side)
        encounters = encounters.join(side_types, f"mmsi_{side}", "left").fillna(
            UNKNOWN, f"ship_type_{side}"
        )
    dimensions = {
        "day_label": utc_day("moment_ts").cast("string"),
        "type_pair": F.array_join(
            F.sort_array(F.array("ship_type_a", "ship_type_b")), "/"
        ),
    }
    # Explode the subtotal groups into rows because the median uses a sort, not an aggregate function.
    for name, expr in dimensions.items():
        encounters = encounters.withColumn(name, F.explode(F.array(expr, F.lit(ALL))))
    exploded = materialize(
        encounters.select(*dimensions, "mmsi_a", "mmsi_b", "dist_m"), "rollup"
    )
    is_side_a = F.col("side") == "a"
    counts = (
        explode_by_vessel(exploded)
        .groupBy(*dimensions)
        .agg(
            F.count_if(is_side_a).alias("encounters"),
            F.count_if(is_side_a & (F.col("dist_m") < study.collision_m)).alias(
                "collisions"
            ),
            F.count_distinct("mmsi").alias("vessels"),
        )
    )
    return counts.join(
        exact_median(exploded, list(dimensions), "dist_m", "median_dist_m"),
        list(dimensions),
    )
