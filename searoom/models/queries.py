"""Predefined model training and scoring queries on a data set.

Each query saves its model to `output`, with evaluation metrics if there is held-out data, and
overwrites any previous model. A scratch folder is used if `output` is not given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from searoom.feed.identity import get_most_frequent_value
from searoom.feed.pings import to_pings
from searoom.models import encounter_kinds, forecast, normalcy, service_craft
from searoom.plans.detection import Detection
from searoom.sources.tables import read_messages, read_table
from searoom.storage.scratch import scratch_folder

# The last ten days of the default study period are held out for testing.
TEST_FROM = date(2021, 12, 22)


def encounter_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a verdict and collision score for each reviewed encounter, using a model instead of rules."""
    return encounter_kinds.classify_reviews(
        read_table(spark, data_dir, "encounter_reviews"),
        to_pings(read_messages(spark, data_dir)),
        TEST_FROM,
        output or scratch_folder(spark, "model"),
    )


def service_craft_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how closely each ship's movement and size match a service craft, regardless of declared type."""
    pings = to_pings(read_messages(spark, data_dir))
    return service_craft.classify_vessels(
        pings, output or scratch_folder(spark, "model")
    )


def position_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the predicted and actual position five minutes ahead for each ship and held-out minute."""
    tracks = Detection.of_data_set(spark, data_dir).tracks
    return forecast.forecast_positions(
        tracks, TEST_FROM, output or scratch_folder(spark, "model")
    )


def track_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score speed and course anomalies for both ships in each encounter, given location and ship type."""
    detection = Detection.of_data_set(spark, data_dir)
    return normalcy.score_encounters(
        detection.encounters,
        detection.tracks,
        get_most_frequent_value(detection.pings, "ship_type"),
        output or scratch_folder(spark, "model"),
    )
