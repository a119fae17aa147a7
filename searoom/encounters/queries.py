"""Predefined encounter queries over a dataset, using the default study config."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searoom.config import UNKNOWN
from searoom.encounters import bystanders, evidence, hulls, pairs, proximity, statistics
from searoom.encounters.pairs import (
    FRAME_COLUMNS,
    MINUTE_COLUMNS,
    PAIR_KEY,
    SUMMARY_COLUMNS,
)
from searoom.feed.identity import get_most_frequent_value
from searoom.feed.pings import to_pings
from searoom.operators.ranking import top_n
from searoom.plans.detection import Detection
from searoom.sources.tables import read_messages
from searoom.storage.scratch import materialize

CLOSEST_PAIRS_LIMIT = 100


def close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frames: pairs of clean pings from different vessels under 500 m apart in one clock minute."""
    detection = Detection.of_data_set(spark, data_dir)
    return detection.unfold_frames(detection.frames.select(*FRAME_COLUMNS, "copies"))


def pair_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate frames to one row per pair and minute, with the minimum distance and mean speeds."""
    return Detection.of_data_set(spark, data_dir).minutes.select(*MINUTE_COLUMNS)


def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each close pair and flag whether it qualifies: 2 to 30 minutes, both at 2 knots or more."""
    return Detection.of_data_set(spark, data_dir).pairs.select(
        *SUMMARY_COLUMNS, "qualifies"
    )


def closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 closest qualifying pairs with vessel names, for analyst review."""
    detection = Detection.of_data_set(spark, data_dir)
    qualifying_pairs = detection.qualifying_pairs.select(*SUMMARY_COLUMNS)
    top_pairs = top_n(
        qualifying_pairs, ["min_dist_m", *PAIR_KEY], CLOSEST_PAIRS_LIMIT, "pair_rank"
    )
    return (
        detection.with_names(materialize(top_pairs, "shortlist"))
        .fillna(UNKNOWN, ["name_a", "name_b"])
        .withColumn("is_collision", F.col("min_dist_m") < detection.study.collision_m)
    )


def closest_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and position of each qualifying pair's closest approach."""
    return Detection.of_data_set(spark, data_dir).encounters


def encounter_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frames of each qualifying pair, with time offsets from its closest approach."""
    detection = Detection.of_data_set(spark, data_dir)
    return detection.unfold_frames(
        evidence.get_frames_with_offsets(detection.encounters, detection.frames)
    )


def encounter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each episode of a pair separately, so that recurring passes are not aggregated together."""
    return pairs.summarise_episodes(Detection.of_data_set(spark, data_dir).minutes)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs in the same grid neighbourhood in the same minute, and how often they were close."""
    return proximity.find_grid_candidates(Detection.of_data_set(spark, data_dir).tracks)


def close_pairs_any_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close approaches by the time gap between pings, flagging pairs that minute bucketing misses."""
    return proximity.find_approaches_by_time_gap(
        Detection.of_data_set(spark, data_dir).tracks
    )


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each moving ship's nearest neighbour per minute, with no distance limit."""
    return proximity.find_nearest_vessels(
        Detection.of_data_set(spark, data_dir).unstored_tracks
    )


def predicted_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which two ships were predicted to pass within 100 m in the next ten minutes."""
    return proximity.find_collision_courses(
        Detection.of_data_set(spark, data_dir).pings
    )


def dropout_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank encounters by subsequent signal dropout asymmetry, since a wrecked vessel stops transmitting."""
    encounters = Detection.of_data_set(spark, data_dir).encounters
    return evidence.rank_by_dropout_asymmetry(encounters, _read_pings(spark, data_dir))


def synchronized_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's time-aligned distance, since its closest pings may be 59 seconds apart."""
    detection = Detection.of_data_set(spark, data_dir)
    return evidence.compute_synchronized_approach(
        detection.encounters, detection.tracks
    )


def hull_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between hulls, rather than antennas, at each encounter's closest approach."""
    detection = Detection.of_data_set(spark, data_dir)
    return hulls.compute_hull_clearance(detection.encounters, detection.pings)


def encounter_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each encounter as overtaking, crossing or head-on, with both vessels' speed changes."""
    detection = Detection.of_data_set(spark, data_dir)
    return evidence.classify_manoeuvres(detection.tracks_around(detection.encounters))


def incident_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ships near each suspected collision, as potential witnesses."""
    incidents = Detection.of_data_set(spark, data_dir).incidents
    return bystanders.witnesses(incidents, _read_pings(spark, data_dir))


def incident_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rescue craft and aircraft that reached each suspected collision, as corroborating evidence."""
    incidents = Detection.of_data_set(spark, data_dir).incidents
    return bystanders.responders(incidents, _read_pings(spark, data_dir))


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter counts per grid cell, normalised by traffic volume."""
    detection = Detection.of_data_set(spark, data_dir)
    return statistics.compute_hotspots(detection.encounters, detection.tracks)


def vessel_encounter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's close-approach counts and closest partner."""
    detection = Detection.of_data_set(spark, data_dir)
    vessel_names = get_most_frequent_value(detection.pings, "vessel_name").select(
        "mmsi", "vessel_name"
    )
    return statistics.build_vessel_profiles(
        detection.tracks, detection.minutes, vessel_names
    )


def encounter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate encounters by day and ship type pair, with subtotals and a grand total."""
    detection = Detection.of_data_set(spark, data_dir)
    ship_types = get_most_frequent_value(detection.pings, "ship_type")
    return statistics.rollup_by_day_and_type(detection.encounters, ship_types)


def _read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_pings(read_messages(spark, data_dir))
