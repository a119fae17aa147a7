"""Test queries on synthetic scenarios small enough to verify by hand."""

import pyarrow as pa
import pytest

from searoom.encounters import queries as encounters
from searoom.feed import queries as feed
from searoom.plans import queries as plans
from searoom.tracks import queries as tracks
from tests.fleet import (
    ALFA,
    BRAVO,
    CHARLIE,
    DELTA,
    LAT,
    LON,
    at,
    make_encounter,
    make_message,
    records,
    values,
    write_data_set,
)

AREAS = pa.Table.from_pylist(
    [
        {
            "area_id": n,
            "area_name": "",
            "sea_region": region,
            "centre_lat": lat,
            "centre_lon": LON,
            "radius_nm": radius,
        }
        for n, region, lat, radius in [
            (1, "inner", LAT, 1.0),
            (2, "outer", LAT, 20.0),
            (3, "empty", 0.0, 20.0),
        ]
    ]
)


def test_selects_top_ranked_pair_per_area(spark, tmp_path):
    rows = make_encounter(ALFA, BRAVO, 40) + make_encounter(
        CHARLIE, DELTA, 20, minutes=2, east=9000
    )
    result_df = plans.multi_area_detection(
        spark, write_data_set(tmp_path, rows, study_areas=AREAS)
    )
    expected = [(1, 6, 1, ALFA), (2, 10, 2, CHARLIE), (3, 0, 0, None)]
    assert (
        values(result_df, "area_id", "clean_pings", "qualifying_pairs", "mmsi_a")
        == expected
    )


def test_exclusion_rule_applies_only_in_its_region(spark, tmp_path):
    rules = pa.table(
        {
            "rule_id": [1, 2, 3],
            "sea_region": ["inner", None, None],
            "applies_to": ["vessel_name", "ship_type", "vessel_name"],
            "match_regex": ["^lots", "tug", "(unclosed"],
        }
    )
    rows = [
        make_message(ALFA, vessel_name="LOTS 7"),
        make_message(BRAVO, ship_type="Tug"),
        make_message(CHARLIE, vessel_name=None),
    ]
    result_df = feed.regional_exclusions(
        spark, write_data_set(tmp_path, rows, study_areas=AREAS, exclusion_rules=rules)
    )
    assert values(result_df, "area_id", "mmsi") == [
        (1, CHARLIE),
        (2, ALFA),
        (2, CHARLIE),
    ]


def test_close_pairs_match_on_time_difference_across_minute_boundaries(spark, tmp_path):
    rows = [
        make_message(ALFA, 59),
        make_message(BRAVO, 61, north=30),
        make_message(BRAVO, 89, north=20),
        make_message(BRAVO, 90, north=10),
    ]
    rows += [make_message(CHARLIE, 0, east=9000), make_message(DELTA, 59, east=9000)]
    (actual,) = records(
        encounters.close_pairs_any_minute(spark, write_data_set(tmp_path, rows))
    )
    assert list(actual.values()) == [
        ALFA,
        BRAVO,
        2,
        2,
        pytest.approx(20),
        at(59),
        at(89),
        True,
    ]


def test_predicts_closest_approach_for_vessels_on_opposite_courses(spark, tmp_path):
    # At ten knots each, the first two vessels close one nautical mile in three minutes. The third is moving away.
    rows = [
        make_message(ALFA, cog=0.0),
        make_message(BRAVO, north=1852, east=50, cog=180.0),
    ]
    rows += [make_message(CHARLIE, north=-500, cog=180.0)]
    (actual,) = records(
        encounters.predicted_closest_approach(spark, write_data_set(tmp_path, rows))
    )
    assert actual["mmsi_b"] == BRAVO and (
        actual["cpa_m"],
        actual["tcpa_s"],
    ) == pytest.approx((50, 180), abs=0.1)


def test_synchronized_distance_exceeds_ping_distance_for_trailing_vessel(
    spark, tmp_path
):
    # Both vessels travel at 5 m/s through the same points, 30 seconds apart. Each leg lasts five minutes.
    rows = [
        make_message(
            mmsi, 300 * leg + delay, north=1500 * leg, east=delay * abs(leg - 4) / 30
        )
        for leg in range(9)
        for mmsi, delay in [(ALFA, 0), (BRAVO, 30)]
    ]
    (actual,) = records(
        encounters.synchronized_closest_approach(spark, write_data_set(tmp_path, rows))
    )
    assert (actual["ping_dist_m"], actual["sync_dist_m"]) == pytest.approx(
        (0, 150), abs=0.01
    )
    assert actual["seconds_compared"] == 1201


def test_witnesses_include_any_vessel_type_within_time_and_distance_limits(
    spark, tmp_path
):
    rows = make_encounter(ALFA, BRAVO, 10, minutes=1) + make_encounter(
        ALFA, BRAVO, 90, minutes=1, start=60
    )
    rows += [
        make_message(CHARLIE, s, north=3005, mobile_type="Class B", sog=0.0)
        for s in (-600, -599, 600, 600, 601)
    ]
    rows += [make_message(DELTA, north=9300), make_message(111_000_001)]
    (actual,) = records(
        encounters.incident_witnesses(spark, write_data_set(tmp_path, rows))
    )
    assert list(actual.values()) == [
        ALFA,
        BRAVO,
        CHARLIE,
        3,
        pytest.approx(3000),
        at(-599),
        at(600),
    ]


def test_only_configured_ship_types_override_default_speed_limit(spark, tmp_path):
    limits = pa.table(
        {"ship_type": ["HSC", "HSC", "Cargo"], "max_knots": [65.0, 80.0, None]}
    )
    rows = [
        make_message(mmsi, 360 * step, north=7 * 1852 * step, ship_type=ship_type)
        for mmsi, ship_type in [(ALFA, "HSC"), (BRAVO, "hsc"), (CHARLIE, "Cargo")]
        for step in (0, 1)
    ]
    result_df = tracks.speed_ceiling_by_type(
        spark, write_data_set(tmp_path, rows, speed_limits=limits)
    )
    expected = [
        (ALFA, 0, 80),
        (ALFA, pytest.approx(70), 80),
        (BRAVO, 0, 60),
        (CHARLIE, 0, 60),
    ]
    assert values(result_df, "mmsi", "implied_knots", "ceiling_knots") == expected
