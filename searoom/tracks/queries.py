"""Predefined track queries for a dataset, using the default study config."""

from pyspark.sql import DataFrame, SparkSession

from searoom.feed.pings import to_pings
from searoom.feed.screening import AREA_RULES, screen_messages
from searoom.operators.copies import expand_duplicates
from searoom.plans.detection import Detection
from searoom.sources.tables import read_messages, read_table
from searoom.storage.scratch import materialize
from searoom.tracks import extracts, reliability, resampling, steps
from searoom.tracks.last_kept import clean_to_last_kept
from searoom.tracks.simplification import simplify
from searoom.tracks.untangling import untangle_shared_ids


def implied_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each screened ping with the previous ping and the time, distance and speed between them."""
    return expand_duplicates(
        steps.with_steps_including_duplicates(
            steps.to_tracks(_read_screened_pings(spark, data_dir))
        )
    )


def drop_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return screened pings whose implied speed from the previous ping is at most 60 knots."""
    return expand_duplicates(_load_clean_tracks(spark, data_dir))


def speed_ceiling_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS jumps using a speed limit per ship type, so valid pings from fast craft are kept."""
    speed_limits = read_table(spark, data_dir, "speed_limits")
    return expand_duplicates(
        steps.filter_by_type_speed_limits(
            _read_screened_pings(spark, data_dir), speed_limits
        )
    )


def jump_cleaning_to_last_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove GPS jumps relative to the last kept ping. Keeps the ping after a spike and drops displaced runs."""
    cleaned_tracks = clean_to_last_kept(
        steps.to_tracks(_read_screened_pings(spark, data_dir))
    )
    return expand_duplicates(materialize(cleaned_tracks, "kept"))


def gps_quality_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's GPS jump rate, maximum jump distance and longest run of jumps."""
    return reliability.gps_quality(_read_screened_pings(spark, data_dir))


def shared_mmsi_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which two vessels share an MMSI. Jump removal would silently drop their tracks."""
    return reliability.shared_id_hours(_read_screened_pings(spark, data_dir))


def split_shared_mmsi_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all screened pings of shared MMSIs, labelled with a per-vessel track number."""
    return expand_duplicates(untangle_shared_ids(_read_screened_pings(spark, data_dir)))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of reported and implied speed per ship type, for tuning limits."""
    return reliability.speed_quantiles(_read_screened_pings(spark, data_dir))


def trajectory_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean pings matching the vessel and time window of each track request."""
    requests = read_table(spark, data_dir, "track_requests")
    return expand_duplicates(
        extracts.extract_requested_tracks(requests, _load_clean_tracks(spark, data_dir))
    )


def track_polyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one time-ordered polyline of clean pings per vessel and day, for plotting."""
    return extracts.daily_polylines(
        steps.clean_tracks(_read_screened_pings(spark, data_dir))
    )


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate clean tracks to whole minutes, so vessels can be compared at the same timestamp."""
    return resampling.resample(
        steps.clean_tracks(_read_screened_pings(spark, data_dir))
    )


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each voyage to fixes from which all others can be interpolated to within 25 metres."""
    return simplify(_load_clean_tracks(spark, data_dir))


def _read_screened_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_messages(read_messages(spark, data_dir))


def _load_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Detection.of_data_set(spark, data_dir).tracks
