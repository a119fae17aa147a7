"""Predefined feed queries over a dataset, using the default study config."""

from pyspark.sql import DataFrame, SparkSession

from searoom.feed import areas, identity, quality, screening
from searoom.feed.pings import PING_COLUMNS, to_pings, with_report_time
from searoom.sources.tables import read_messages, read_table


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw and parsed UTC timestamp (null if invalid), to trace rejected messages."""
    return with_report_time(read_messages(spark, data_dir)).select(
        "file_day", "mmsi", "ts_text", "ts"
    )


def normalize_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with an MMSI and a valid timestamp, in the ten-column schema shared by jobs."""
    return to_pings(read_messages(spark, data_dir)).select(*PING_COLUMNS)


def geofence_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ship pings within the study area and period, with their distance from the area's centre."""
    pings = screening.screen_messages(
        read_messages(spark, data_dir), rules=screening.AREA_RULES
    )
    return pings.select(*PING_COLUMNS, screening.centre_km().alias("centre_km"))


def screen_moving_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area's pings, excluding small, stationary and service craft, which cause false positives."""
    return screening.screen_messages(read_messages(spark, data_dir)).select(
        *PING_COLUMNS
    )


def screening_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ping with a pass/fail flag per screening rule, to explain why a vessel is missing."""
    rule_flags = [
        passed.alias(f"passes_{rule.__name__}")
        for rule, passed in screening.evaluate_rules().items()
    ]
    return to_pings(read_messages(spark, data_dir)).select(
        "mmsi", "ts", "lat", "lon", *rule_flags
    )


def screening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pings each screening rule rejects, and how many of them fail no other rule."""
    return quality.audit_rules(to_pings(read_messages(spark, data_dir)))


def daily_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects, duplicates and late-arriving rows per delivery, to validate it before use."""
    return quality.profile_deliveries(read_messages(spark, data_dir))


def repeated_ping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per vessel, flagging those with different positions as conflicts."""
    return quality.find_duplicate_timestamps(to_pings(read_messages(spark, data_dir)))


def approx_heavy_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transmitters that account for at least one percent of a delivery's messages."""
    return quality.find_heavy_transmitters(read_messages(spark, data_dir))


def vessel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent name per screened vessel, with ping and variant counts."""
    names = identity.get_most_frequent_value(
        screening.screen_messages(read_messages(spark, data_dir)), "vessel_name"
    )
    return names.withColumnsRenamed(
        {"copies": "name_pings", "variants": "name_variants"}
    )


def vessel_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transmitter's name history with validity intervals."""
    return identity.build_name_history(to_pings(read_messages(spark, data_dir)))


def regional_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study area's pings, excluding service craft matched by its region's patterns."""
    filtered_pings = areas.apply_regional_rules(
        to_pings(read_messages(spark, data_dir)),
        read_table(spark, data_dir, "study_areas"),
        read_table(spark, data_dir, "exclusion_rules"),
    )
    return filtered_pings.select(
        "area_id", "mmsi", "ts", "lat", "lon", "sog", "vessel_name", "ship_type"
    )
