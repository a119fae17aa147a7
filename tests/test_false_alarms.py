"""Tests for false positive filters, using synthetic data with four false positives closer than the collision."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from searoom.plans import queries
from tests.fleet import ALFA, at, make_encounter, make_message, values, write_data_set

MOORED, PILOT, RAFTED, COLLISION, FLEETING, SLOW, APART, SPIKED, ABROAD = range(
    ALFA, ALFA + 90, 10
)
AIRCRAFT = 111_000_001
SCENARIO_START_HOURS = {
    MOORED: 0,
    AIRCRAFT: 5,
    PILOT: 10,
    RAFTED: 15,
    COLLISION: 20,
    FLEETING: 25,
    SLOW: 30,
    APART: 35,
}
SCENARIO_START_HOURS |= {SPIKED: 40, ABROAD: 45}


def make_scenario(mmsi: int, metres: float, minutes: int = 3, **fields) -> list[dict]:
    return make_encounter(
        mmsi,
        mmsi + 1,
        metres,
        minutes,
        start=3600 * SCENARIO_START_HOURS[mmsi],
        **fields,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        *make_scenario(MOORED, 1, minutes=40),
        *make_scenario(AIRCRAFT, 2, minutes=25),
        *make_scenario(
            PILOT, 3, minutes=19, ship_type="Undefined", vessel_name="HARBOUR PILOT 2"
        ),
        *make_scenario(RAFTED, 4, minutes=6, mobile_type="Class B"),
        *make_scenario(COLLISION, 5),
        *make_encounter(COLLISION, COLLISION + 1, 300, minutes=1, start=3600 * 50),
        *make_scenario(FLEETING, 50, minutes=1),
        *make_scenario(SLOW, 200, sog=1.5),
        *make_scenario(APART, 700, minutes=5),
        *make_scenario(SPIKED, 400, minutes=1),
        make_message(SPIKED, 3600 * SCENARIO_START_HOURS[SPIKED] - 700, east=50_000),
        *make_scenario(ABROAD, 0, lat=40.0),
    ]
    reviews = [
        (mmsi, mmsi + 1, mmsi, hour) for mmsi, hour in SCENARIO_START_HOURS.items()
    ]
    reviews += [
        (1, COLLISION, COLLISION + 1, 50),
        (2, COLLISION, COLLISION + 1, 60),
        (3, COLLISION, COLLISION, 20),
    ]
    review_rows = [
        {
            "review_id": review_id,
            "mmsi_1": mmsi_1,
            "mmsi_2": mmsi_2,
            "event_ts": at(3600 * hour),
            "verdict": "passing",
        }
        for review_id, mmsi_1, mmsi_2, hour in reviews
    ]
    return write_data_set(
        tmp_path_factory.mktemp("alarms"),
        rows,
        encounter_reviews=pa.Table.from_pylist(review_rows),
    )


def test_each_refinement_round_removes_previous_top_false_positive(spark, data_dir):
    top_pairs_df = queries.false_positive_refinement(spark, data_dir).filter(
        "pair_rank = 1"
    )
    assert values(top_pairs_df, "round_no", "mmsi_a") == list(
        enumerate([MOORED, AIRCRAFT, PILOT, RAFTED, COLLISION])
    )


def test_disabling_filter_restores_its_false_positive(spark, data_dir):
    outcomes = values(
        queries.filter_ablation(spark, data_dir), "left_out", "mmsi_a", "new_pairs"
    )
    assert len(outcomes) == 13
    assert [outcome for outcome in outcomes if outcome[1:] != (COLLISION, 0)] == [
        ("max_minutes", MOORED, 1),
        ("mean_speed", COLLISION, 1),
        ("min_minutes", COLLISION, 1),
        ("mobile_type", RAFTED, 1),
        ("ship_mmsi", AIRCRAFT, 1),
        ("vessel_name", PILOT, 1),
    ]


def test_threshold_sweep_counts_only_minutes_within_each_distance(spark, data_dir):
    rows = queries.threshold_sweep(spark, data_dir).collect()
    outcomes = {row[:4]: (row.qualifying_pairs, row.mmsi_a) for row in rows}
    assert outcomes[500, 2, 30, 2] == outcomes[100, 3, 15, 1] == (1, COLLISION)
    assert outcomes[250, 3, 60, 1] == (3, MOORED)
    assert outcomes[500, 5, 30, 1] == (0, None)
    assert outcomes[1000, 5, 30, 2] == (1, APART)


def test_close_operations_catalog_classifies_each_pair(spark, data_dir):
    assert dict(
        values(queries.close_operations_catalog(spark, data_dir), "mmsi_a", "category")
    ) == {
        AIRCRAFT: "non_ship",
        MOORED: "lying_together",
        PILOT: "service_craft",
        RAFTED: "small_craft",
        COLLISION: "unexplained",
        FLEETING: "fleeting",
        SLOW: "slow",
    }


def test_backtest_reports_stage_that_drops_each_encounter(spark, data_dir, caplog):
    with caplog.at_level("INFO", "searoom"):
        backtest_df = queries.detection_backtest(spark, data_dir)
    assert dict(values(backtest_df, "review_id", "outcome")) == {
        1: "other_moment",
        2: "unheard",
        3: "not_close",
        AIRCRAFT: "outside_study",
        MOORED: "lying_together",
        PILOT: "screened_out",
        RAFTED: "screened_out",
        COLLISION: "detected",
        FLEETING: "fleeting",
        SLOW: "slow",
        APART: "not_close",
        SPIKED: "gps_jumps",
        ABROAD: "outside_study",
    }
    ranked_df = backtest_df.dropna("all", subset=["pair_rank", "dist_m"]).withColumn(
        "dist_m", F.round("dist_m")
    )
    assert values(ranked_df, "review_id", "pair_rank", "dist_m") == [
        (COLLISION, 1, 5.0)
    ]
    assert (
        "passing: detected 1, fleeting 1, gps_jumps 1, lying_together 1, not_close 2"
        in caplog.text
    )
