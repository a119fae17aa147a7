"""Cluster vessels and grid cells using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, FINE_CELL_DEG, Study
from searoom.encounters.pairs import PAIR_KEY, explode_by_vessel
from searoom.functions.clock import clock_minute, minute_start, utc_day
from searoom.functions.geo import grid_cells
from searoom.operators.components import connected_components
from searoom.storage.scratch import materialize
from searoom.tracks.segments import is_stationary
from searoom.traffic.density import CELL_KEYS

# Minimum total stationary vessel-minutes for a cell to count as part of a berth.
MIN_BERTH_MINUTES = 10

# Four of a cell's eight neighbours are enough to find every pair of adjacent cells.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def encounter_groups(frames: DataFrame) -> DataFrame:
    """Assign each vessel to its connected component in each day's graph of close approaches."""
    edges = frames.select(
        utc_day(minute_start("t_min")).alias("ping_day"), *PAIR_KEY
    ).distinct()
    edges = materialize(edges, "links")
    groups = connected_components(
        edges, *PAIR_KEY, scope=["ping_day"]
    ).withColumnsRenamed({"node": "mmsi", "component": "group_mmsi"})
    partner_counts = (
        explode_by_vessel(edges)
        .groupBy("ping_day", "mmsi")
        .agg(F.count("*").alias("partners"))
    )
    members = groups.join(partner_counts, ["ping_day", "mmsi"])
    group_sizes = members.groupBy("ping_day", "group_mmsi").agg(
        F.count("*").alias("group_size"),
        F.floor(F.sum("partners") / 2).alias("group_links"),
    )
    return members.join(group_sizes, ["ping_day", "group_mmsi"]).select(
        "ping_day", "mmsi", "group_mmsi", "group_size", "group_links", "partners"
    )


def berths(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Find cells where vessels are often stationary and label each with its cluster of adjacent cells."""
    dwell_times = (
        pings.filter(is_stationary(study))
        .withColumns(grid_cells(FINE_CELL_DEG))
        .groupBy(*CELL_KEYS, "mmsi")
        .agg(F.count_distinct(clock_minute("ts")).alias("minutes"))
        .select(F.struct(*CELL_KEYS).alias("node"), "mmsi", "minutes")
    )
    dwell_times = materialize(dwell_times, "stays")
    berth_cells = (
        dwell_times.groupBy("node")
        .agg(F.sum("minutes").alias("vessel_minutes"))
        .filter(F.col("vessel_minutes") >= MIN_BERTH_MINUTES)
    )
    forward_neighbours = F.array(
        *(
            F.struct(
                *(
                    (F.col("node")[axis] + delta).alias(axis)
                    for axis, delta in zip(CELL_KEYS, offset)
                )
            )
            for offset in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    candidate_edges = berth_cells.select(
        F.col("node").alias("origin"), F.explode(forward_neighbours).alias("node")
    )
    clusters = connected_components(
        candidate_edges.join(berth_cells, "node", "left_semi"), "origin", "node"
    )
    clustered_cells = berth_cells.join(clusters, "node", "left").withColumn(
        "cluster", F.coalesce("component", "node")
    )
    cluster_sizes = (
        dwell_times.join(clustered_cells, "node")
        .groupBy("cluster")
        .agg(
            F.count_distinct("node").alias("cluster_cells"),
            F.count_distinct("mmsi").alias("cluster_vessels"),
        )
    )
    return clustered_cells.join(cluster_sizes, "cluster").select(
        "node.*",
        "vessel_minutes",
        *(F.col("cluster")[axis].alias(f"cluster_{axis}") for axis in CELL_KEYS),
        "cluster_cells",
        "cluster_vessels",
    )
