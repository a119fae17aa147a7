"""Boundary tests for the screening rules and vessel pair thresholds."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from searoom.config import DEFAULT_STUDY, Area
from searoom.feed.pings import to_pings
from searoom.feed.screening import screen_messages, evaluate_rules
from searoom.operators.copies import COPIES_PER_BLOCK
from searoom.plans.detection import Detection
from tests.fleet import (
    ALFA,
    BRAVO,
    make_encounter,
    make_message,
    messages,
    records,
    values,
)

# Each case is (field overrides for a valid message, rules expected to fail).
CASES = [
    ({}, ""),
    ({"lat": 54.0}, "radius"),
    ({"lat": 56.5}, "radius"),
    ({"lat": 56.51}, "box radius"),
    ({"lat": None}, "box radius"),
    ({"lon": 374.2}, "box radius"),
    ({"mmsi": 199_999_999}, "ship_mmsi"),
    ({"mmsi": 200_000_000}, ""),
    ({"mmsi": 799_999_999}, ""),
    ({"mmsi": 800_000_000}, "ship_mmsi"),
    ({"ts_text": "30/11/2021 23:59:59"}, "period"),
    ({"ts_text": "01/12/2021 00:00:00"}, ""),
    ({"ts_text": "31/12/2021 23:59:59"}, ""),
    ({"ts_text": "01/01/2022 00:00:00"}, "period"),
    ({"mobile_type": None}, "mobile_type"),
    ({"mobile_type": "Class B"}, "mobile_type"),
    ({"nav_status": None}, ""),
    ({"nav_status": "moored"}, ""),
    ({"nav_status": "Aground"}, "nav_status"),
    ({"sog": 0.49}, "min_speed"),
    ({"sog": 0.5}, ""),
    ({"sog": 102.3}, ""),
    ({"sog": None}, "min_speed"),
    ({"sog": float("nan")}, "min_speed"),
    ({"ship_type": None, "vessel_name": None}, ""),
    ({"ship_type": "Port TENDER"}, "ship_type"),
    ({"vessel_name": "Portugal"}, "vessel_name"),
    ({"vessel_name": "CAESAR II"}, "vessel_name"),
    ({"vessel_name": "kbv 1"}, "vessel_name"),
    ({"vessel_name": "CAESAR"}, ""),
    ({"vessel_name": "KBV1"}, ""),
]


@pytest.fixture
def cases(spark):
    return messages(
        spark,
        [
            make_message(ALFA, heading=n) | overrides
            for n, (overrides, _) in enumerate(CASES)
        ],
    )


def test_each_case_fails_only_the_expected_rules(cases):
    rules = {rule.__name__: predicate for rule, predicate in evaluate_rules().items()}
    results = records(to_pings(cases).withColumns(rules), "heading")
    failures = [" ".join(name for name in rules if not row[name]) for row in results]
    assert failures == [failed for _, failed in CASES]


def test_screening_keeps_messages_that_pass_all_rules(cases):
    assert values(screen_messages(cases), "heading") == [
        (n,) for n, (_, failed) in enumerate(CASES) if not failed
    ]


def test_screening_uses_custom_study_area_and_name_keywords(spark):
    study = replace(
        DEFAULT_STUDY,
        area=Area.around(-18.4, 179.99, 10),
        service_name_words=("LOODS",),
    )
    names = ["TUG", "LOODS 1"]
    rows = [
        make_message(ALFA),
        *(
            make_message(BRAVO, lat=-18.4, lon=-179.95, vessel_name=name)
            for name in names
        ),
    ]
    assert values(screen_messages(messages(spark, rows), study), "vessel_name") == [
        ("TUG",)
    ]


def test_pings_are_paired_only_within_the_same_minute_bucket(spark):
    rows = [
        make_message(ALFA, 0),
        make_message(BRAVO, 59),
        make_message(ALFA, 179),
        make_message(BRAVO, 180),
    ]
    assert Detection.of_messages(messages(spark, rows)).frames.count() == 1


def test_pair_distance_duration_and_speed_thresholds(spark):
    scenarios = [
        (10, 1, 9),
        (10, 2, 9),
        (10, 30, 9),
        (10, 31, 9),
        (10, 2, 2),
        (10, 2, 1.99),
        (499.9, 2, 9),
    ]
    rows = make_encounter(ALFA + 100, ALFA + 101, metres=500.1)
    for n, (metres, minutes, sog) in enumerate(scenarios):
        rows += make_encounter(
            ALFA + 2 * n,
            ALFA + 2 * n + 1,
            metres,
            minutes,
            start=3600 * (n + 1),
            sog=sog,
        )
    pairs = records(Detection.of_messages(messages(spark, rows)).pairs, "mmsi_a")
    assert [pair["qualifies"] for pair in pairs] == [
        False,
        True,
        True,
        False,
        True,
        False,
        True,
    ]


def test_mean_speed_weights_minutes_equally(spark):
    rows = [
        *[make_message(ALFA, sog=1.0)] * 3,
        make_message(BRAVO),
        make_message(ALFA, 60, sog=3.0),
        make_message(BRAVO, 60),
    ]
    pairs = Detection.of_messages(messages(spark, rows)).pairs
    assert values(pairs, "frames", "mean_sog_a", "qualifies") == [(4, 2.0, True)]


def test_heavily_duplicated_message_preserves_its_count(spark):
    duplicates = spark.range(COPIES_PER_BLOCK * 2 + 1).select(
        *(F.lit(v).alias(n) for n, v in make_message(ALFA).items())
    )
    df = messages(spark, [make_message(BRAVO)] * 2).unionByName(
        duplicates, allowMissingColumns=True
    )
    detection = Detection.of_messages(df)
    assert detection.frames.count() == 1
    assert detection.unfold_frames(detection.frames).count() == 2 * duplicates.count()
