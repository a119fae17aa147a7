"""Tests for model quality on held-out data, input invariance and data leakage."""

import math
import random
import statistics
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from searoom.feed.pings import to_pings
from searoom.models import encounter_kinds, normalcy, queries, service_craft
from searoom.models.forecast import Forecaster
from searoom.models.forests import Forest
from searoom.models.quality import read_metrics
from searoom.plans.detection import Detection
from searoom.sources.tables import read_messages, read_table
from searoom.storage.folders import Folder
from searoom.tracks.resampling import resample
from tests.comparing import run_reference_sql
from tests.fleet import (
    ALFA,
    at,
    great_circle_m,
    make_message,
    messages,
    records,
    values,
    write_data_set,
)

TEST_START = datetime(2021, 12, 22, tzinfo=UTC)


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 10
    return statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_encounter_classifier_quality_on_held_out_reviews(spark, large_data, tmp_path):
    reviews = read_table(spark, large_data, "encounter_reviews")
    rows = records(
        queries.encounter_classifier(spark, large_data, str(tmp_path)).join(
            reviews, "review_id"
        )
    )
    assert len(rows) == reviews.count()
    assert all(
        0 <= r["collision_score"] <= 1 and r["is_test"] == (r["event_ts"] >= TEST_START)
        for r in rows
    )
    test_rows = [row for row in rows if row["is_test"] and row["verdict"]]
    accuracy = statistics.mean(
        row["predicted_verdict"] == row["verdict"] for row in test_rows
    )
    assert accuracy >= 0.85
    assert (
        area_under_roc(
            [
                (row["verdict"] == "collision", row["collision_score"])
                for row in test_rows
            ]
        )
        >= 0.85
    )
    assert read_metrics(Folder(spark, tmp_path))["accuracy"] == pytest.approx(accuracy)


def test_predictions_ignore_review_ids_vessel_order_and_test_labels(
    spark, small_data, tmp_path
):
    reviews = read_table(spark, small_data, "encounter_reviews")
    perturbed_df = reviews.select(
        F.negative("review_id").alias("review_id"),
        F.col("mmsi_2").alias("mmsi_1"),
        F.col("mmsi_1").alias("mmsi_2"),
        "event_ts",
        F.when(F.col("event_ts") < TEST_START, F.col("verdict"))
        .otherwise("unheard of")
        .alias("verdict"),
    )
    pings = to_pings(read_messages(spark, small_data))
    predictions = []
    for input_df in (reviews, perturbed_df.repartition(5)):
        scored_df = encounter_kinds.classify_reviews(
            input_df, pings, queries.TEST_FROM, str(tmp_path)
        )
        predictions.append(
            records(scored_df.withColumn("review_id", F.abs("review_id")), "review_id")
        )
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize(
    "verdict, expected", [(None, ("passing", 0.0)), ("collision", ("collision", 1.0))]
)
def test_classifier_handles_missing_messages_and_fewer_than_two_classes(
    spark, tmp_path, verdict, expected
):
    reviews = spark.createDataFrame(
        [(1, 5, 6, at(0), verdict), (2, 7, 7, TEST_START, "towing")],
        "review_id long, mmsi_1 long, mmsi_2 long, event_ts timestamp, verdict string",
    )
    pings = to_pings(messages(spark, [make_message(ALFA)]))
    scored_df = encounter_kinds.classify_reviews(
        reviews, pings, queries.TEST_FROM, str(tmp_path)
    )
    assert values(scored_df, "predicted_verdict", "collision_score") == [expected] * 2


def test_forest_supports_high_cardinality_labels(spark):
    rows = [([0.0], "collision")] * 50 + [
        ([1.0 + n], f"verdict {n}") for n in range(130)
    ]
    train_df = spark.createDataFrame(rows, "features array<double>, label string")
    scored = records(Forest.train(train_df, "passing").score(train_df, "collision"))
    assert len(scored) == len(rows) and all(
        row["score"] > 0.5 for row in scored if row["label"] == "collision"
    )


def test_service_craft_classifier_quality_on_held_out_vessels(
    spark, large_data, tmp_path
):
    rows = records(queries.service_craft_classifier(spark, large_data, str(tmp_path)))
    observed_mmsis = run_reference_sql("vessel_table_upsert", large_data)[
        "mmsi"
    ].to_pylist()
    assert sorted(row["mmsi"] for row in rows) == sorted(
        mmsi for mmsi in observed_mmsis if 2e8 <= mmsi < 8e8
    )
    test_rows = [
        row
        for row in rows
        if row["mmsi"] % 5 == 0 and row["declared_service"] is not None
    ]
    auc = area_under_roc(
        [(row["declared_service"], row["service_score"]) for row in test_rows]
    )
    assert auc >= 0.9
    assert read_metrics(Folder(spark, tmp_path))["area_under_roc"] == pytest.approx(auc)


def test_vessel_features_ignore_names_and_types(spark, rough_data):
    pings = to_pings(read_messages(spark, rough_data))
    anonymized_df = pings.drop(
        "vessel_name", "ship_type", "cargo_type", "mobile_type", "imo", "callsign"
    )
    rows = records(service_craft.vessel_features(anonymized_df))
    assert rows and all(
        map(math.isfinite, (value for row in rows for value in row["features"]))
    )


def test_forecast_outperforms_persistence_baseline(spark, large_data, tmp_path):
    positions = {
        (row["mmsi"], row["ts"].replace(tzinfo=UTC).timestamp()): (
            row["lat"],
            row["lon"],
        )
        for row in run_reference_sql("resample_tracks", large_data).to_pylist()
    }
    rows = records(queries.position_forecast(spark, large_data, str(tmp_path)))
    assert len(rows) == sum(
        epoch_s >= TEST_START.timestamp() for _, epoch_s in positions
    )
    errors, baseline_errors = [], []
    for row in rows:
        current, future = (
            positions.get((row["mmsi"], row["ts"].timestamp() + offset_s))
            for offset_s in (0, 300)
        )
        assert math.isfinite(row["pred_lat"] + row["pred_lon"]) and (
            row["true_lat"] is None
        ) == (not future)
        if future:
            assert math.dist(future, (row["true_lat"], row["true_lon"])) < 1e-9
            errors.append(great_circle_m(row["pred_lat"], row["pred_lon"], *future))
            baseline_errors.append(great_circle_m(*current, *future))
    assert statistics.median(errors) <= statistics.median(baseline_errors) / 10
    assert Forecaster.load(Folder(spark, tmp_path)) != Forecaster()


def test_forecaster_fits_small_sample_with_large_residuals(spark):
    # A fast ship with constant acceleration, so the dead reckoning error is always 600 metres.
    rows = [
        make_message(ALFA, 60 * minute, north=20 * minute**2) for minute in range(25)
    ]
    positions = resample(Detection.of_messages(messages(spark, rows)).tracks)
    row = (
        Forecaster.train(positions)
        .predict(positions)
        .filter(F.col("ts") == at(600))
        .first()
    )
    assert great_circle_m(row.pred_lat, row.pred_lon, row.true_lat, row.true_lon) < 30


def test_forecast_does_not_leak_future_data(spark, rough_data):
    positions = resample(Detection.of_data_set(spark, rough_data).tracks)
    model = Forecaster((0.3, -0.2, 0.1))
    is_past = F.col("ts") <= at(22 * 3600 + 120)
    columns = ("mmsi", "ts", "pred_lat", "pred_lon")
    full_data_predictions = values(model.predict(positions).filter(is_past), *columns)
    assert full_data_predictions == values(
        model.predict(positions.filter(is_past)), *columns
    )


def make_straight_track(
    mmsi: int, start_s: int, course: float, cross_track_m: float, sog: float = 12.0
) -> list:
    """Build a one-hour straight track with its midpoint `cross_track_m` to the right of the test origin."""
    cos_course = math.cos(math.radians(course))
    sin_course = math.sin(math.radians(course))
    rows = []
    for second in range(0, 3600, 30):
        along_m = (second - 1800) * sog * 1852 / 3600
        north = along_m * cos_course - cross_track_m * sin_course
        east = along_m * sin_course + cross_track_m * cos_course
        rows.append(make_message(mmsi, start_s + second, north, east, sog=sog))
    return rows


def test_fast_lane_crossing_is_anomalous_even_when_repeated(spark, tmp_path):
    rows = [
        row
        for ship in range(30)
        for row in make_straight_track(ALFA + ship, 7200 * ship, 0, 0)
    ]
    rows += [
        row
        for day in range(8)
        for row in make_straight_track(ALFA + 99, -86400 * day, 90, 0, sog=26.0)
    ]
    normal, crossing = records(
        queries.track_anomaly_scores(spark, write_data_set(tmp_path, rows)), "mmsi"
    )
    assert (normal["mmsi"], crossing["mmsi"]) == (ALFA, ALFA + 99)
    for score_col in ("speed_score", "course_score", "anomaly_score"):
        assert normal[score_col] < 0.5 and crossing[score_col] > 4


def test_only_vessel_of_its_type_is_excluded_from_its_own_baseline(spark):
    tracks = Detection.of_messages(
        messages(spark, make_straight_track(ALFA, 0, 90, 0, sog=26.0))
    ).tracks
    observations = normalcy.observe(
        tracks, spark.createDataFrame([(ALFA, "HSC")], "mmsi long, ship_type string")
    )
    surprisals = values(
        normalcy.with_surprisal(
            observations, normalcy.fit_baseline_histograms(observations)
        ),
        "surprisal",
    )
    assert surprisals and all(
        value == pytest.approx(math.log2(normalcy.NUM_BINS)) for (value,) in surprisals
    )
