"""Vessel proximity analyses that complement the clock-minute frames used for detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, FINE_CELL_DEG, Study
from searoom.encounters.pairs import PAIR_KEY, frame_weight
from searoom.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    clock_minute,
    seconds_between,
)
from searoom.functions.columns import sum_if
from searoom.functions.geo import METRES_PER_NM, distance_m, grid_cells, plane_offset
from searoom.operators.nearest import nearest_neighbours
from searoom.operators.once import with_columns_no_pushdown
from searoom.operators.pair_join import Axis, nearby_pairs, pairs_within
from searoom.storage.scratch import materialize

# Maximum time gap for two pings to be treated as simultaneous.
MAX_GAP_S = 30

# Collision warnings consider ships within two nautical miles, look up to ten minutes ahead, and ignore
# pairs with negligible relative speed.
SEARCH_RADIUS_M = 2 * METRES_PER_NM
LOOKAHEAD_S = 600
MIN_CLOSING_M_PER_S = 0.1


def find_grid_candidates(tracks: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Count candidate and close frames per vessel pair in the same or adjacent grid cells in the same minute."""
    axes = [Axis(cell, reach=1, cell=2) for cell in grid_cells(FINE_CELL_DEG).values()]
    candidates = nearby_pairs(
        tracks.withColumn("t_min", clock_minute("ts")), axes, ["t_min"]
    )
    dist_m = distance_m("lat_a", "lon_a", "lat_b", "lon_b")
    return (
        candidates.withColumn("dist_m", dist_m)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum(frame_weight()).alias("candidates"),
            F.count_distinct("t_min").alias("shared_minutes"),
            sum_if(F.col("dist_m") < study.close_m, frame_weight()).alias(
                "close_frames"
            ),
            F.min("dist_m").alias("min_dist_m"),
        )
    )


def find_approaches_by_time_gap(
    tracks: DataFrame, study: Study = DEFAULT_STUDY, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Summarise pairs with close pings at most `max_gap_s` apart, flagging those that minute bucketing misses.

    The time tolerance covers a full minute, so one join finds both these matches and the clock-minute frames.
    """
    tolerance_s = max(max_gap_s, SECONDS_PER_MINUTE - 1)
    time_axis = Axis(F.unix_seconds("ts"), tolerance_s, cell=2 * (tolerance_s + 1))
    is_match = F.abs(seconds_between("ts_a", "ts_b")) <= max_gap_s
    same_minute = clock_minute("ts_a") == clock_minute("ts_b")
    return (
        pairs_within(tracks, study.close_m, keys=[], further_axes=[time_axis])
        .groupBy(*PAIR_KEY)
        .agg(
            sum_if(is_match, frame_weight()).alias("match_count"),
            sum_if(is_match & ~same_minute, frame_weight()).alias("cross_minute"),
            F.min(F.when(is_match, F.col("dist_m"))).alias("min_dist_m"),
            F.min(F.when(is_match, F.least("ts_a", "ts_b"))).alias("first_ts"),
            F.max(F.when(is_match, F.greatest("ts_a", "ts_b"))).alias("last_ts"),
            F.every(~same_minute).alias("is_new"),
        )
        .filter(F.col("match_count") > 0)
    )


def find_nearest_vessels(tracks: DataFrame) -> DataFrame:
    """Find each vessel's nearest neighbour per minute, using the latest positions in that minute."""
    return nearest_neighbours(
        _get_latest_per_minute(tracks, ["ts", "lat", "lon"]), ["t_min"]
    ).select("mmsi", "t_min", "nearest_mmsi", "dist_m")


def find_collision_courses(pings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Find the pairs and minutes where constant course and speed predict a collision within LOOKAHEAD_S.

    cpa_m is the distance at the closest point of approach (CPA), and tcpa_s is the time to CPA from the
    later of the two pings.
    """
    valid_pings = pings.filter(
        (F.col("cog") >= 0) & (F.col("cog") < 360) & (F.col("sog") <= study.max_knots)
    )
    speed = F.col("sog") * METRES_PER_NM / SECONDS_PER_HOUR
    course = F.radians("cog")
    states = _get_latest_per_minute(
        valid_pings, ["ts", "lat", "lon", "sog", "cog"]
    ).withColumns({"vx": speed * F.sin(course), "vy": speed * F.cos(course)})

    # Position and velocity of B relative to A at the time of the later ping.
    reference_ts = F.greatest("ts_a", "ts_b")
    age_a = seconds_between("ts_a", reference_ts)
    age_b = seconds_between("ts_b", reference_ts)
    relative_state = {}
    for axis, offset in zip("xy", plane_offset("lat_a", "lon_a", "lat_b", "lon_b")):
        velocity_a = F.col(f"v{axis}_a")
        velocity_b = F.col(f"v{axis}_b")
        relative_state[axis] = offset + velocity_b * age_b - velocity_a * age_a
        relative_state[f"v{axis}"] = velocity_b - velocity_a

    x, y, vx, vy = map(F.col, ("x", "y", "vx", "vy"))
    relative_speed = F.sqrt(vx * vx + vy * vy)
    cpa_exprs = {
        "cpa_m": F.try_divide(F.abs(x * vy - y * vx), relative_speed),
        "tcpa_s": F.try_divide(-(x * vx + y * vy), vx * vx + vy * vy),
    }
    return (
        with_columns_no_pushdown(
            pairs_within(states, SEARCH_RADIUS_M, ["t_min"]), relative_state
        )
        .filter(relative_speed >= MIN_CLOSING_M_PER_S)
        .withColumns(cpa_exprs)
        .filter(
            F.col("tcpa_s").between(1, LOOKAHEAD_S)
            & (F.col("cpa_m") < study.collision_m)
        )
        .select(*PAIR_KEY, "t_min", "dist_m", *cpa_exprs)
    )


def _get_latest_per_minute(pings: DataFrame, order_by: list[str]) -> DataFrame:
    latest_pings = pings.groupBy("mmsi", clock_minute("ts").alias("t_min")).agg(
        F.max(F.struct(*order_by)).alias("last")
    )
    return materialize(latest_pings.select("mmsi", "t_min", "last.*"), "places")
