"""Tests that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import floor

from searoom.feed.queries import approx_heavy_transmitters
from searoom.storage.store import Store
from searoom.tracks.queries import approx_speed_quantiles
from searoom.traffic.density import SKETCH_TABLE
from searoom.traffic.queries import approx_vessels_per_cell
from tests.comparing import run_reference_sql
from tests.fleet import ALFA, make_message, records, values, write_data_set


def test_vessels_per_cell(spark, rough_data):
    mmsis_by_cell_day = defaultdict(list)
    for ping in run_reference_sql("full_pings", rough_data).to_pylist():
        for day_label in (str(ping["ts"].date()), "ALL") if ping["is_located"] else ():
            mmsis_by_cell_day[
                floor(ping["lat"] / 0.1), floor(ping["lon"] / 0.1), day_label
            ].append(ping["mmsi"])
    rows = records(approx_vessels_per_cell(spark, rough_data))
    assert len(rows) == len(mmsis_by_cell_day)
    for row in rows:
        mmsis = mmsis_by_cell_day[row["lat_cell"], row["lon_cell"], row["day_label"]]
        assert row["pings"] == len(mmsis)
        assert abs(row["approx_vessels"] - len(set(mmsis))) <= max(
            2, 0.05 * len(set(mmsis))
        )


def test_daily_sketches_have_bounded_size_and_deduplicate_vessels_across_days(
    spark, tmp_path
):
    rows = [
        make_message(ALFA + n + 10_000 * day, day * 86400)
        for day in (0, 1)
        for n in range(20_000)
    ]
    data_dir = write_data_set(tmp_path, rows)
    output_dir = str(tmp_path / "sketches")
    approx_vessels_per_cell(spark, data_dir, output_dir)
    *_, total_row = records(
        approx_vessels_per_cell(spark, data_dir, output_dir), "day_label"
    )
    assert (
        total_row["pings"] == 40_000
        and abs(total_row["approx_vessels"] - 30_000) < 1500
    )
    assert all(
        len(row["sketch"]) < 9000
        for row in records(Store(spark, output_dir).read(SKETCH_TABLE))
    )


def test_speed_quantiles(spark, large_data):
    speeds = defaultdict(list)
    steps = run_reference_sql("track_steps", large_data).select(
        ["ship_type", "sog", "dt_hours", "implied_knots"]
    )
    for ship_type, sog, dt_hours, implied_knots in zip(*steps.to_pydict().values()):
        speeds[ship_type or "UNKNOWN", "reported"].append(sog)
        if dt_hours:
            speeds[ship_type or "UNKNOWN", "implied"].append(implied_knots)
    rows = records(approx_speed_quantiles(spark, large_data))
    assert len(rows) == len(speeds)
    for row in rows:
        sorted_speeds = sorted(speeds[row["ship_type"], row["measure"]])
        assert row["value_count"] == len(sorted_speeds)
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            assert (
                bisect_left(sorted_speeds, row[column] * (1 - 1e-6))
                / len(sorted_speeds)
                <= quantile + 0.002
            )
            assert (
                bisect_right(sorted_speeds, row[column] * (1 + 1e-6))
                / len(sorted_speeds)
                >= quantile - 0.002
            )


def test_heavy_transmitters(spark, small_data):
    rows = run_reference_sql("parse_timestamp", small_data).to_pylist()
    message_counts = Counter(
        (row["file_day"], row["mmsi"]) for row in rows if row["mmsi"] is not None
    )
    daily_totals = Counter(day for day, _ in message_counts.elements())
    expected = [
        (day, mmsi, daily_totals[day], n)
        for (day, mmsi), n in message_counts.items()
        if 100 * n >= daily_totals[day]
    ]
    result_df = approx_heavy_transmitters(spark, small_data)
    assert values(result_df, *result_df.columns) == sorted(expected)
