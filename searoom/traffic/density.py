"""Traffic density aggregations on a spatial grid."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import COARSE_CELL_DEG, FINE_CELL_DEG
from searoom.feed.pings import to_pings
from searoom.functions.clock import clock_minute, minute_start, utc_day
from searoom.functions.columns import literal_rows, sum_if
from searoom.functions.geo import grid_cells, is_located
from searoom.sources.deliveries import pending_deliveries
from searoom.storage.store import Store

CELL_KEYS = ["lat_cell", "lon_cell"]

SKETCH_TABLE = "vessel_sketches"
# A HyperLogLog sketch with 2^13 registers uses up to about 8 kB and has a relative error of about 1%.
SKETCH_BITS = 13


def cell_visits(tracks: DataFrame) -> DataFrame:
    """Aggregate the ping count and speed sum per vessel, minute and fine grid cell."""
    return (
        tracks.withColumns({"t_min": clock_minute("ts"), **grid_cells(FINE_CELL_DEG)})
        .groupBy("t_min", *CELL_KEYS, "mmsi")
        .agg(
            F.sum("copies").alias("pings"),
            F.sum(F.col("sog") * F.col("copies")).alias("sog_sum"),
        )
    )


def neighbourhood_density(tracks: DataFrame) -> DataFrame:
    """Count pings and vessels per minute in each occupied cell and in its 3x3 neighbourhood."""
    offsets = literal_rows(["north", "east"], product((-1, 0, 1), repeat=2))
    is_centre_cell = (F.col("north") == 0) & (F.col("east") == 0)
    pings_by_vessel = (
        cell_visits(tracks)
        .select("*", offsets)
        .groupBy(
            "t_min",
            (F.col("lat_cell") + F.col("north")).alias("lat_cell"),
            (F.col("lon_cell") + F.col("east")).alias("lon_cell"),
            "mmsi",
        )
        .agg(
            sum_if(is_centre_cell, "pings").alias("inside"),
            F.sum("pings").alias("nearby"),
        )
    )
    return (
        pings_by_vessel.groupBy("t_min", *CELL_KEYS)
        .agg(
            F.sum("inside").alias("pings"),
            F.count_if(F.col("inside") > 0).alias("vessels"),
            F.sum("nearby").alias("nearby_pings"),
            F.count("*").alias("nearby_vessels"),
        )
        .filter(F.col("pings") > 0)
    )


def density_grid(tracks: DataFrame) -> DataFrame:
    """Aggregate each cell's traffic over the whole period and find its peak minute (the earliest on ties)."""
    minute_keys = [*CELL_KEYS, "t_min"]
    vessel_keys = [*CELL_KEYS, "mmsi"]
    subtotals = (
        cell_visits(tracks)
        .groupingSets([minute_keys, vessel_keys], *CELL_KEYS, "t_min", "mmsi")
        .agg(
            F.count("*").alias("visits"),
            *(F.sum(name).alias(name) for name in ("pings", "sog_sum"))
        )
    )
    is_minute_row = F.col("t_min").isNotNull()
    peak = F.max(
        F.when(
            is_minute_row, F.struct("visits", F.negative("t_min").alias("earliness"))
        )
    )
    return subtotals.groupBy(*CELL_KEYS).agg(
        sum_if(is_minute_row, "pings").alias("pings"),
        F.count("mmsi").alias("vessels"),
        sum_if(is_minute_row, "visits").alias("vessel_minutes"),
        (sum_if(is_minute_row, "sog_sum") / sum_if(is_minute_row, "pings")).alias(
            "mean_sog"
        ),
        peak["visits"].alias("peak_vessels"),
        minute_start(-peak["earliness"]).alias("peak_ts"),
    )


def store_vessel_sketches(messages: DataFrame, store: Store) -> None:
    """Append a ping count and an HLL sketch of MMSIs per coarse cell and day. Idempotent per delivery."""
    pending = pending_deliveries(messages, store)
    if pending is None:
        return
    sketches = (
        to_pings(pending.messages.filter(is_located()))
        .withColumns({"ping_day": utc_day("ts"), **grid_cells(COARSE_CELL_DEG)})
        .groupBy(*CELL_KEYS, "ping_day")
        .agg(
            F.count("*").alias("pings"),
            F.hll_sketch_agg("mmsi", SKETCH_BITS).alias("sketch"),
        )
    )
    with pending.load_into(store) as load:
        load.append(SKETCH_TABLE, sketches)


def estimate_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct MMSIs per cell from HLL sketches, for each day and overall (day_label ALL)."""
    day_labels = F.explode(F.array(F.col("ping_day").cast("string"), F.lit("ALL")))
    return (
        sketches.withColumn("day_label", day_labels)
        .groupBy(*CELL_KEYS, "day_label")
        .agg(
            F.sum("pings").alias("pings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_vessels"),
        )
    )
