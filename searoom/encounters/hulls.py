"""Hull-to-hull clearance. Antennas remain tens of metres apart even when ships touch.

Each hull is modelled as a rectangle of the reported dimensions around the antenna, rotated to the heading.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.encounters.pairs import PAIR_KEY, explode_by_vessel, value_for_side
from searoom.functions.columns import all_of, any_of, finite_or_null
from searoom.functions.geo import plane_offset

# Metres from the antenna to bow, stern, port side and starboard side.
HULL_DIMENSION_COLUMNS = ("size_a", "size_b", "size_c", "size_d")

_SIDES = ("ahead", "astern", "port", "starboard")


def compute_hull_clearance(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute the minimum distance between hulls per encounter: 0 on contact, null if either is unknown."""
    with_hulls = encounters.join(
        _get_hull_dimensions(encounters, pings), PAIR_KEY, "left"
    )
    hull_a, hull_b = F.col("hull_a"), F.col("hull_b")
    with_hulls = with_hulls.withColumns(
        dict(zip(("east", "north"), plane_offset("lat_a", "lon_a", "lat_b", "lon_b")))
    )
    east, north = F.col("east"), F.col("north")
    corner_offsets = {
        "b_from_a": _corner_offsets_from_hull(hull_a, hull_b, east, north),
        "a_from_b": _corner_offsets_from_hull(hull_b, hull_a, -east, -north),
    }
    # Separating axis test: two rectangles are disjoint if and only if one lies entirely beyond a side
    # of the other. Their minimum distance is then attained at a corner.
    are_disjoint = any_of(
        F.array_min(F.col(name)[side]) > 0 for name in corner_offsets for side in _SIDES
    )
    min_corner_dist = F.array_min(
        F.transform(F.concat(*corner_offsets), _distance_from_hull)
    )
    clearance = F.when(
        hull_a.isNotNull() & hull_b.isNotNull(),
        F.when(are_disjoint, min_corner_dist).otherwise(0.0),
    )
    return with_hulls.withColumns(corner_offsets).select(
        *PAIR_KEY, "dist_m", clearance.alias("clearance_m")
    )


def _get_hull_dimensions(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    """Return hull_a and hull_b: the minimum valid (heading, dimensions) struct among the closest frame's pings."""
    ping_key = ["mmsi", "ts", "lat", "lon"]
    closest_pings = explode_by_vessel(encounters).select(
        *PAIR_KEY,
        "side",
        "mmsi",
        *(
            F.coalesce(value_for_side("a", f"{name}_a"), f"{name}_b").alias(name)
            for name in ping_key[1:]
        ),
    )
    is_valid = F.col("heading").between(0, 359) & all_of(
        finite_or_null(size) > 0 for size in HULL_DIMENSION_COLUMNS
    )
    reported_hulls = (
        pings.filter(is_valid)
        .join(closest_pings, ping_key, "left_semi")
        .groupBy(*ping_key)
        .agg(F.min(F.struct("heading", *HULL_DIMENSION_COLUMNS)).alias("hull"))
    )
    hull_exprs = (
        F.min(value_for_side(side, "hull")).alias(f"hull_{side}") for side in "ab"
    )
    return (
        closest_pings.join(reported_hulls, ping_key).groupBy(*PAIR_KEY).agg(*hull_exprs)
    )


def _corner_offsets_from_hull(
    ref_hull: Column, other_hull: Column, east: Column, north: Column
) -> Column:
    """Compute the signed offset of each corner of `other_hull` beyond each side of `ref_hull`.

    `east` and `north` give the other vessel's antenna position relative to the reference vessel's.
    """
    heading = F.radians(ref_hull["heading"])
    rotation = F.radians(other_hull["heading"] - ref_hull["heading"])
    corners = F.array(
        *(
            F.struct(along.alias("along"), across.alias("across"))
            for along in (other_hull["size_a"], -other_hull["size_b"])
            for across in (-other_hull["size_c"], other_hull["size_d"])
        )
    )

    def compute_side_offsets(corner: Column) -> Column:
        along, across = corner["along"], corner["across"]
        longitudinal = east * F.sin(heading) + north * F.cos(heading)
        longitudinal += along * F.cos(rotation) - across * F.sin(rotation)
        lateral = east * F.cos(heading) - north * F.sin(heading)
        lateral += along * F.sin(rotation) + across * F.cos(rotation)
        projections = zip(
            _SIDES,
            (longitudinal, -longitudinal, -lateral, lateral),
            HULL_DIMENSION_COLUMNS,
        )
        return F.struct(
            *(
                (projection - ref_hull[size]).alias(side)
                for side, projection, size in projections
            )
        )

    return F.transform(corners, compute_side_offsets)


def _distance_from_hull(corner: Column) -> Column:
    longitudinal_gap = F.greatest(corner["ahead"], corner["astern"], F.lit(0.0))
    lateral_gap = F.greatest(corner["port"], corner["starboard"], F.lit(0.0))
    return F.hypot(longitudinal_gap, lateral_gap)
