"""Exact nearest-neighbour search at any distance, without cross joining all vessels in each minute.

Positions are sorted along a Z-order curve, where consecutive positions are usually close. The distance
to the predecessor bounds each position's search radius, and the search uses the grid level that suits
that radius: fine in a harbour, coarse in open water. Few positions in any cell have a radius as large
as the cell, so the number of comparisons stays linear in the number of positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.functions.geo import distance_m
from searoom.operators.pair_join import with_side_suffix
from searoom.operators.range_join import circle_spans, range_join
from searoom.operators.sequences import with_previous
from searoom.storage.scratch import materialize

# Cell size of the finest grid, and the scale factor between grid levels.
_MIN_CELL_M = 8.0
_CELL_GROWTH_FACTOR = 4.0
# Upper bound on the distance between any two points on Earth.
_MAX_DISTANCE_M = 2.1e7

# Z-order resolution, and the number of low bits that address positions within a quarter-degree tile.
_STEPS_PER_DEGREE = 2**18
_TILE_BITS = 32


def nearest_neighbours(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the nearest other vessel with the same keys for each position (keys, mmsi, lat, lon).

    Returns the keys, mmsi, nearest_mmsi and dist_m. Ties are broken by lowest mmsi. Both nearest_mmsi
    and dist_m are null if the group has no other vessel. The input is read twice.
    """
    location_key = [*keys, "lat", "lon"]
    # Deduplicate identical positions so colocated vessels count as one location on both sides of the search.
    locations = positions.groupBy(*location_key).agg(
        F.min("mmsi").alias("mmsi"), F.count("*").alias("vessels")
    )
    locations = materialize(_with_search_bound(locations, keys), "spots")
    is_shared = F.col("vessels") > 1
    nearby = _find_candidates(locations.filter(~is_shared), locations, keys)
    colocated = _colocated_candidates(positions, locations.filter(is_shared), keys)
    return (
        positions.select(*keys, "mmsi")
        .unionByName(nearby.unionByName(colocated), allowMissingColumns=True)
        .groupBy(*keys, "mmsi")
        .agg(F.min("neighbour").alias("neighbour"))
        .select(*keys, "mmsi", "neighbour.nearest_mmsi", "neighbour.dist_m")
    )


def _with_search_bound(locations: DataFrame, keys: Sequence[str]) -> DataFrame:
    z_indexed = locations.withColumn(
        "z", _spread_bits(F.col("lat") + 90) * 2 + _spread_bits(F.col("lon") + 180)
    )
    lagged = with_previous(
        z_indexed,
        keys,
        ["z", "lat", "lon"],
        ["lat", "lon"],
        piece=F.shiftright("z", _TILE_BITS),
    )
    bound = F.coalesce(
        distance_m("lat", "lon", "prev_lat", "prev_lon"), F.lit(_MAX_DISTANCE_M)
    )
    level = F.ceil(
        F.log(
            _CELL_GROWTH_FACTOR,
            F.greatest(2 * F.col("bound_m") / _MIN_CELL_M, F.lit(1.0)),
        )
    )
    return lagged.select(*locations.columns, bound.alias("bound_m")).withColumn(
        "level", level
    )


def _spread_bits(degrees: Column) -> Column:
    """Insert a zero before each bit of the quantized coordinate by parsing its binary digits in base 4."""
    return F.conv(F.bin(F.floor(degrees * _STEPS_PER_DEGREE)), 4, 10).cast("long")


def _find_candidates(
    query_points: DataFrame, locations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    grid_key = [*keys, "level"]
    targets = locations.select(*keys, "mmsi", "lat", "lon").join(
        query_points.select(*grid_key).distinct(), keys
    )
    cell_m = F.pow(_CELL_GROWTH_FACTOR, "level") * _MIN_CELL_M
    search_spans = circle_spans("lat_a", "lon_a", F.col("bound_m_a"), cell_m)
    candidates = range_join(
        with_side_suffix(query_points, "a", grid_key), targets, search_spans, grid_key
    )
    return candidates.filter(F.col("mmsi") != F.col("mmsi_a")).select(
        *keys,
        F.col("mmsi_a").alias("mmsi"),
        _neighbour_struct(distance_m("lat_a", "lon_a", "lat", "lon"), F.col("mmsi")),
    )


def _colocated_candidates(
    positions: DataFrame, shared_locations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair the lowest MMSI at each shared location with every other vessel there, in both directions."""
    location_key = [*keys, "lat", "lon"]
    min_mmsis = shared_locations.select(*location_key, F.col("mmsi").alias("lowest"))
    colocated = positions.join(min_mmsis, location_key).filter(
        F.col("mmsi") != F.col("lowest")
    )
    symmetric_pairs = F.array(
        *(
            F.struct(
                F.col(vessel_col).alias("mmsi"),
                _neighbour_struct(F.lit(0.0), F.col(neighbour_col)),
            )
            for vessel_col, neighbour_col in (("mmsi", "lowest"), ("lowest", "mmsi"))
        )
    )
    return colocated.select(*keys, F.inline(symmetric_pairs))


def _neighbour_struct(dist_m: Column, mmsi: Column) -> Column:
    return F.struct(dist_m.alias("dist_m"), mmsi.alias("nearest_mmsi")).alias(
        "neighbour"
    )
