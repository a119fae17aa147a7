"""Third-party vessels near a suspected collision: potential witnesses and responders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters.pairs import PAIR_KEY
from searoom.feed import screening
from searoom.functions.clock import SECONDS_PER_HOUR, seconds_between
from searoom.functions.geo import METRES_PER_NM, distance_m, is_located
from searoom.operators.copies import collapse_duplicates
from searoom.operators.range_join import (
    circle_spans,
    semi_join_on_cells,
    range_join,
    time_span,
)

WITNESS_RADIUS_M = 5 * METRES_PER_NM
discover_queries = METRES_PER_NM  # Responder search radius, in metres.
RESPONSE_TIME_S = 6 * SECONDS_PER_HOUR


def witnesses(
    incidents: DataFrame, pings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find other ships that reported within five nautical miles around the time of each incident."""
    ship_pings = pings.filter(screening.ship_mmsi(study))
    half_window_s = study.track_reach_s
    nearby_pings = _find_nearby_pings(
        incidents, ship_pings, WITNESS_RADIUS_M, half_window_s, half_window_s
    )
    return nearby_pings.groupBy(*PAIR_KEY, F.col("mmsi").alias("witness_mmsi")).agg(
        F.sum("copies").alias("pings"),
        F.min("away_m").alias("min_dist_m"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def responders(
    incidents: DataFrame, pings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarise service craft and aircraft within one nautical mile in the six hours after each incident."""
    is_aircraft = F.col("mmsi").between(*study.aircraft_mmsi)
    responder_pings = pings.filter(is_aircraft | screening.is_service_craft(study))
    arrivals = (
        _find_nearby_pings(
            incidents, responder_pings, discover_queries, 0, RESPONSE_TIME_S
        )
        .filter(F.col("ts") > F.col("moment_ts"))
        .groupBy(*PAIR_KEY, "mmsi")
        .agg(F.min(seconds_between("moment_ts", "ts")).alias("delay_s"))
    )
    response_stats = arrivals.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("responders"),
        F.count_if(is_aircraft).alias("aircraft"),
        F.min(F.struct("delay_s", "mmsi"))["mmsi"].alias("first_mmsi"),
        F.min("delay_s").alias("delay_s"),
    )
    return (
        incidents.select(*PAIR_KEY)
        .join(response_stats, PAIR_KEY, "left")
        .fillna(0, ["responders", "aircraft"])
    )


def _find_nearby_pings(
    incidents: DataFrame, pings: DataFrame, radius_m: float, before_s: int, after_s: int
) -> DataFrame:
    """Return third-party pings within each incident's radius and time window, with their distance as away_m."""
    locations = incidents.select(*PAIR_KEY, "moment_ts", "mid_lat", "mid_lon")
    spans = [
        time_span("moment_ts", before_s, after_s, cell_s=before_s + after_s),
        *circle_spans("mid_lat", "mid_lon", radius_m, cell_m=2 * radius_m),
    ]
    positions = collapse_duplicates(
        semi_join_on_cells(locations, pings.filter(is_located()), spans),
        ["mmsi", "ts", "lat", "lon"],
    )
    return (
        range_join(locations, positions, spans)
        .filter(~F.col("mmsi").isin(*map(F.col, PAIR_KEY)))
        .withColumn("away_m", distance_m("lat", "lon", "mid_lat", "mid_lon"))
        .filter(F.col("away_m") <= radius_m)
    )
