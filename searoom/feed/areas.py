"""Table-driven study areas and regional exclusion rules for service craft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.functions.geo import METRES_PER_NM, distance_m, is_located
from searoom.operators.range_join import broadcast_if_small, circle_spans, range_join
from searoom.storage.scratch import materialize

# The fields that an exclusion rule may apply to.
RULE_FIELDS = ("vessel_name", "ship_type")

_AREA_CELL_M = 200_000.0


def assign_areas(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per ping and containing study area, with the area_id."""
    circles = areas.filter(~F.isnan("radius_nm")).select(
        "area_id",
        "centre_lat",
        "centre_lon",
        (F.col("radius_nm") * METRES_PER_NM).alias("radius_m"),
    )
    spans = circle_spans("centre_lat", "centre_lon", F.col("radius_m"), _AREA_CELL_M)
    return (
        range_join(circles, pings.filter(is_located()), spans, is_lookup=True)
        .filter(
            distance_m("lat", "lon", "centre_lat", "centre_lon") <= F.col("radius_m")
        )
        .select("area_id", *pings.columns)
    )


def apply_regional_rules(
    pings: DataFrame, areas: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each area's pings, excluding those that match a service craft rule for its region."""
    exclusions = materialize(_find_excluded_values(pings, areas, rules), "barred")
    area_pings = assign_areas(pings, areas)
    for field in RULE_FIELDS:
        excluded_values = exclusions.filter(
            F.col("applies_to") == field
        ).withColumnRenamed("text", field)
        area_pings = area_pings.join(
            broadcast_if_small(excluded_values), ["area_id", field], "left_anti"
        )
    return area_pings


def _find_excluded_values(
    pings: DataFrame, areas: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the vessel names and ship types excluded in each area.

    Regex patterns from a table are recompiled for every row, so they are evaluated once per distinct
    value rather than once per ping.
    """
    compiled_regex = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "match_regex"
    )
    valid_rules = (
        rules.filter(F.col("match_regex").isNotNull())
        .withColumn("compiled", compiled_regex)
        .filter(F.col("compiled").isNotNull())
        .select(
            "sea_region",
            "applies_to",
            F.concat(F.lit("(?i)"), "match_regex").alias("pattern"),
        )
    )
    distinct_values = (
        pings.unpivot([], list(RULE_FIELDS), "applies_to", "text").dropna().distinct()
    )
    matched = distinct_values.join(
        broadcast_if_small(valid_rules), "applies_to"
    ).filter(F.rlike("text", "pattern"))
    area_regions = areas.select(
        "area_id", F.explode(F.array("sea_region", F.lit(None))).alias("region")
    )
    return (
        matched.join(area_regions, F.col("sea_region").eqNullSafe(F.col("region")))
        .select("area_id", "applies_to", "text")
        .distinct()
    )
