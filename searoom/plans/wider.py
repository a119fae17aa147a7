"""Extend the detection to multiple areas and non-commercial vessels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Study
from searoom.encounters.pairs import PAIR_KEY, slower_mean_knots
from searoom.feed import screening
from searoom.feed.areas import assign_areas
from searoom.feed.pings import to_pings
from searoom.functions.columns import all_of, any_of, holds
from searoom.functions.geo import is_located
from searoom.operators.pair_join import with_side_suffix
from searoom.operators.ranking import with_rank
from searoom.plans.detection import Detection

# The transponder class of pleasure craft and other small boats.
SMALL_CRAFT_CLASS = "Class B"


def closest_per_area(
    messages: DataFrame, areas: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run the detection per area and return its clean ping count, qualifying pair count and closest encounter."""
    rules = [screening.ship_mmsi, screening.period, *screening.VESSEL_RULES]
    pings = assign_areas(screening.screen_messages(messages, study, rules), areas)
    detection = Detection(pings, study, scope=["area_id"])
    clean_counts = detection.tracks.groupBy("area_id").agg(
        F.sum("copies").alias("clean_pings")
    )
    closest = F.min(F.struct("dist_m", *PAIR_KEY, "moment_ts", "close_minutes"))
    encounter_summary = detection.encounters.groupBy("area_id").agg(
        F.count("*").alias("qualifying_pairs"),
        *(
            closest[name].alias(name)
            for name in (*PAIR_KEY, "moment_ts", "dist_m", "close_minutes")
        ),
    )
    return (
        areas.select("area_id")
        .join(clean_counts, "area_id", "left")
        .join(encounter_summary, "area_id", "left")
        .fillna(0, ["clean_pings", "qualifying_pairs"])
    )


def detect_worldwide(messages: DataFrame, study: Study = DEFAULT_STUDY) -> Detection:
    """Create a detection over all moving ships, with no area or period filter."""
    rules = [screening.ship_mmsi, *screening.VESSEL_RULES]
    return Detection(
        screening.screen_messages(messages.filter(is_located()), study, rules), study
    )


def catalogue_close_operations(
    messages: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify every pair of moving transmitters that came close in the study area by likely cause."""
    rules = [screening.box, screening.period, screening.radius, screening.min_speed]
    detection = Detection(screening.screen_messages(messages, study, rules), study)
    flag_conditions = {
        "service": screening.is_service_craft(study),
        "small": F.col("mobile_type") == SMALL_CRAFT_CLASS,
    }
    close_minutes = F.col("close_minutes")
    category = (
        F.when(
            ~all_of(F.col(mmsi_col).between(*study.ship_mmsi) for mmsi_col in PAIR_KEY),
            "non_ship",
        )
        .when(F.col("service_a") | F.col("service_b"), "service_craft")
        .when(F.col("small_a") | F.col("small_b"), "small_craft")
        .when(close_minutes > study.max_close_minutes, "lying_together")
        .when(slower_mean_knots() < study.min_mean_knots, "slow")
        .when(close_minutes < study.min_close_minutes, "fleeting")
        .otherwise("unexplained")
    )
    return _with_vessel_flags(detection.pairs, detection.pings, flag_conditions).select(
        *PAIR_KEY, category.alias("category"), "min_dist_m", "close_minutes"
    )


def rerank_without_service_craft(
    messages: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the qualifying pairs with and without vessels that any ping identifies as service craft.

    Screening evaluates each ping independently, so a tug passes whenever its name and type are missing.
    """
    qualifying = Detection.of_messages(messages, study).qualifying_pairs.select(
        *PAIR_KEY, "min_dist_m"
    )
    flag_conditions = {"service": screening.is_service_craft(study)}
    flagged_pairs = _with_vessel_flags(qualifying, to_pings(messages), flag_conditions)
    ranked = with_rank(flagged_pairs, ["min_dist_m", *PAIR_KEY], "pair_rank")
    has_service_craft = F.col("service_a") | F.col("service_b")
    reranked = with_rank(
        ranked.filter(~has_service_craft), ["pair_rank"], "strict_rank"
    )
    return reranked.unionByName(
        ranked.filter(has_service_craft), allowMissingColumns=True
    )


def _with_vessel_flags(
    pairs: DataFrame, pings: DataFrame, flag_conditions: dict[str, Column]
) -> DataFrame:
    """Add <flag>_a and <flag>_b, which are true if any of that vessel's pings meets the flag's condition."""
    vessel_flags = (
        pings.filter(any_of(flag_conditions.values()))
        .groupBy("mmsi")
        .agg(
            *(
                F.some(condition).alias(name)
                for name, condition in flag_conditions.items()
            )
        )
    )
    flagged_pairs = pairs
    for side in "ab":
        flagged_pairs = flagged_pairs.join(
            with_side_suffix(vessel_flags, side), f"mmsi_{side}", "left"
        )
    flag_cols = [f"{name}_{side}" for name in flag_conditions for side in "ab"]
    return flagged_pairs.select(
        *pairs.columns, *(holds(F.col(flag)).alias(flag) for flag in flag_cols)
    )
