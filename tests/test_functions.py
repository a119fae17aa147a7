"""Tests for time and geometry expressions and the configuration derived from them."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from searoom.config import Area, DayRange
from searoom.functions import clock, geo
from tests.fleet import great_circle_m, records


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns: Column) -> list:
        aliased_columns = (
            column.alias(f"c{index}") for index, column in enumerate(columns)
        )
        return list(records(spark.range(1).select(*aliased_columns))[0].values())

    return evaluate_columns


def parsed(text: str | None) -> Column:
    return clock.parse_report_time(F.lit(text).cast("string"))


def test_report_times_are_utc(evaluate):
    # The second timestamp does not exist in the test session's time zone.
    timestamps = evaluate(parsed("29/02/2020 23:59:59"), parsed("03/10/2021 02:30:00"))
    assert timestamps == [
        datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC),
        datetime(2021, 10, 3, 2, 30, tzinfo=UTC),
    ]


def test_invalid_timestamps_parse_to_null(evaluate):
    invalid_texts = [
        None,
        "",
        "junk",
        "31/02/2021 00:00:00",
        "1/12/2021 00:00:00",
        "01/12/2021 24:00:00",
        "01/12/2021 23:59:60",
        "01/12/0000 00:00:00",
        "01/12/-2021 00:00:00",
        "01/12/2021 00:00:00 ",
        "01/12/2021 00:00:00\n",
        "2021-12-01 00:00:00",
    ]
    assert evaluate(*map(parsed, invalid_texts)) == [None] * len(invalid_texts)


def test_days_and_minutes_round_down_before_1970(evaluate):
    ts = parsed("31/12/1969 23:59:30")
    assert evaluate(clock.clock_minute(ts), clock.utc_day(ts)) == [
        -1,
        date(1969, 12, 31),
    ]


def test_time_midpoint_and_format_utc_preserve_fractional_seconds(evaluate):
    start_ts = parsed("13/12/2021 02:27:29")
    end_ts = parsed("13/12/2021 02:27:58")
    formatted = evaluate(
        clock.format_utc(clock.time_midpoint(end_ts, start_ts)),
        clock.format_utc(start_ts),
    )
    assert formatted == ["2021-12-13 02:27:43.500000", "2021-12-13 02:27:29"]


def test_distances(evaluate):
    distances = evaluate(
        geo.distance_m(0.0, 0.0, 1.0, 0.0),
        geo.distance_m(55.223067, 14.243730, 55.223092, 14.243683),
        geo.distance_m(0.0, 179.999, 0.0, -179.999),
        geo.distance_m(12.0, 30.0, -12.0, -150.0),
        geo.distance_m(55.0, 14.0, 55.0, 14.0),
    )
    assert distances == pytest.approx(
        [111_195.08, 4.076, 222.390, 20_015_114.4, 0], rel=1e-4
    )
    assert evaluate(geo.distance_m(F.lit(None).cast("double"), 0.0, 0.0, 0.0)) == [None]


def test_mid_longitude_uses_shorter_arc(evaluate):
    pairs = [(10.0, 20.0), (179.0, -177.0), (177.0, -179.0), (179.0, -179.0)]
    midpoints = evaluate(
        *(geo.mid_longitude(F.lit(lon_a), F.lit(lon_b)) for lon_a, lon_b in pairs)
    )
    assert midpoints == [15, -179, 179, -180]


def test_bearing_and_angle_between(evaluate):
    angles = evaluate(
        geo.bearing(0.0, 0.0, 0.0, 1.0), geo.angle_between(F.lit(350.0), F.lit(20.0))
    )
    assert angles == pytest.approx([90, 30])


def test_area_bounding_box_contains_its_circle():
    area = Area.around(70.0, 20.0, 100)
    grid = [
        (66 + row / 20, 10 + column / 20) for row in range(160) for column in range(400)
    ]
    points_in_circle = [
        point
        for point in grid
        if great_circle_m(*point, 70, 20) <= area.radius_km * 1000
    ]
    for coordinates, (low, high) in zip(
        zip(*points_in_circle), (area.lat_range, area.lon_range)
    ):
        assert low <= min(coordinates) < low + 0.1
        assert high - 0.1 < max(coordinates) <= high


@pytest.mark.parametrize("centre", [(89.8, 0.0), (-18.4, 179.9)])
def test_areas_at_pole_or_date_line_span_all_longitudes(centre):
    assert Area.around(*centre, radius_nm=30).lon_range == (-180, 180)


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DayRange(date(2021, 12, 2), date(2021, 12, 1))
