"""Test track cleaning, simplification and splitting against reference implementations and known results."""

import random
import time
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from searoom.feed.pings import to_pings
from searoom.session import overridden
from searoom.tracks import queries
from searoom.tracks.resampling import resample
from searoom.tracks.simplification import simplify
from searoom.tracks.steps import to_tracks
from searoom.tracks.strands import spin_strands
from tests.comparing import run_reference_sql
from tests.fleet import (
    ALFA,
    BRAVO,
    at,
    great_circle_m,
    make_message,
    messages,
    records,
    values,
    write_data_set,
)

TRACK = ("mmsi", "ts", "lat", "lon", "sog")


@pytest.fixture
def tiny_batches(spark):
    """Make groups span several Arrow batches."""
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        yield


def knots(start: dict, end: dict) -> float:
    seconds = max((end["ts"] - start["ts"]).total_seconds(), 1)
    return (
        great_circle_m(start["lat"], start["lon"], end["lat"], end["lon"])
        / 1852
        / seconds
        * 3600
    )


def reference_clean_pings(pings: list[dict]) -> list[dict]:
    valid_pings = []
    for ping in pings:
        if (
            not valid_pings
            or valid_pings[-1]["mmsi"] != ping["mmsi"]
            or knots(valid_pings[-1], ping) <= 60
        ):
            valid_pings.append(ping)
    return valid_pings


def test_gps_jump_filters_on_single_and_consecutive_outliers(spark, tmp_path):
    offsets = [0, 9000, 0, 0, 9000, 9000, 9000, 0, 0]
    data_dir = write_data_set(
        tmp_path,
        [make_message(ALFA, 10 * n, east=east) for n, east in enumerate(offsets)],
    )
    assert values(queries.drop_gps_jumps(spark, data_dir), "ts") == [
        (at(s),) for s in (0, 30, 50, 60, 80)
    ]
    cleaned_df = queries.jump_cleaning_to_last_kept(spark, data_dir)
    assert values(cleaned_df, "ts") == [(at(s),) for s in (0, 20, 30, 70, 80)]


@pytest.fixture(scope="module")
def contested_data(tmp_path_factory):
    """Write a data set with conflicting positions for each MMSI.

    Three vessels share one MMSI for several days, so the first ping determines the whole
    cleaning result. A second MMSI reports random positions across the area.
    """
    rng = random.Random(3)
    rows = [
        make_message(
            ALFA, second + rng.randrange(200), east=30_000 * vessel + rng.random()
        )
        for second in range(0, 3 * 86400, 300)
        for vessel in range(3)
    ]
    for _ in range(2500):
        offsets = (rng.uniform(-60_000, 60_000) for _ in "ne")
        rows.append(make_message(BRAVO, rng.randrange(6 * 86400) // 60 * 60, *offsets))
    return write_data_set(tmp_path_factory.mktemp("contested"), rows + rows[::9])


@pytest.mark.parametrize("data_set", ["small_data", "rough_data", "contested_data"])
def test_jump_cleaning_to_last_kept_matches_sequential_reference(
    spark, request, tiny_batches, data_set
):
    data_dir = request.getfixturevalue(data_set)
    screened = records(queries.implied_speed(spark, data_dir).select(*TRACK), *TRACK)
    actual = records(queries.jump_cleaning_to_last_kept(spark, data_dir), *TRACK)
    assert len(actual) < len(screened)
    assert actual == reference_clean_pings(screened)


def error_m(start: dict, end: dict, fix: dict) -> float:
    fraction = (fix["ts"] - start["ts"]) / (end["ts"] - start["ts"])
    lat, lon = (
        start[axis] + (end[axis] - start[axis]) * fraction for axis in ("lat", "lon")
    )
    return great_circle_m(lat, lon, fix["lat"], fix["lon"])


def count_required_splits(fixes: list[dict]) -> int:
    errors = [error_m(fixes[0], fixes[-1], fix) for fix in fixes[1:-1]]
    if max(errors, default=0) <= 25:
        return 0
    split_index = errors.index(max(errors)) + 1
    return (
        1
        + count_required_splits(fixes[: split_index + 1])
        + count_required_splits(fixes[split_index:])
    )


@pytest.mark.parametrize("data_set", ["small_data", "rough_data", "contested_data"])
def test_simplified_tracks_meet_error_and_size_limits(
    spark, request, tiny_batches, data_set
):
    data_dir = request.getfixturevalue(data_set)
    pings = sorted(
        run_reference_sql("voyage_pings", data_dir).to_pylist(), key=itemgetter(*TRACK)
    )
    fixes = {(ping["mmsi"], ping["ts"]): ping for ping in pings}
    rows = records(queries.track_simplification(spark, data_dir))
    retained = {(row["mmsi"], row["ts"].replace(tzinfo=None)): row for row in rows}
    get_preserved_fields = itemgetter("voyage_no", "lat", "lon")
    assert len(retained) == len(rows)
    assert all(
        get_preserved_fields(row) == get_preserved_fields(fixes[key])
        for key, row in retained.items()
    )

    reference_count = 0
    for _, voyage in groupby(fixes.values(), key=itemgetter("mmsi", "voyage_no")):
        voyage = list(voyage)
        retained_indices = [
            i for i, fix in enumerate(voyage) if (fix["mmsi"], fix["ts"]) in retained
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(voyage) - 1)
        for start, end in pairwise(retained_indices):
            assert all(
                error_m(voyage[start], voyage[end], fix) <= 25
                for fix in voyage[start + 1 : end]
            )
        reference_count += min(len(voyage), 2) + count_required_splits(voyage)
    assert len(retained) <= 1.05 * reference_count


@pytest.mark.parametrize("fixes_per_task", [250_000, 150])
def test_long_voyages_are_simplified_end_to_end(spark, fixes_per_task):
    seconds = range(0, 3 * 86400, 600)
    rows = [make_message(ALFA, second, north=second / 10) for second in seconds]
    rows += [
        make_message(BRAVO, second, north=abs(second - 60_000) / 10)
        for second in seconds
    ]
    retained = values(
        simplify(to_tracks(to_pings(messages(spark, rows))), 25, fixes_per_task),
        "mmsi",
        "ts",
    )
    assert [ts for mmsi, ts in retained if mmsi == ALFA] == [at(0), at(seconds[-1])]
    bravo_timestamps = [ts for mmsi, ts in retained if mmsi == BRAVO]
    assert {at(0), at(60_000), at(seconds[-1])} <= set(bravo_timestamps) and len(
        bravo_timestamps
    ) <= 4


def test_splits_million_pings_in_one_mmsi_hour_within_time_limit():
    count = 1_000_000
    second, ping_index = np.divmod(np.arange(count), 278)
    pings = pa.table(
        {
            "second": second,
            "lat": 55 + ping_index // 139 * 0.2 + ping_index * 1e-7,
            "lon": 14 + second * 1e-4,
        }
    )
    start_time = time.process_time()
    strand_ids = pa.Table.from_batches(
        spin_strands((), iter(pings.to_batches(10_000)), 60)
    )["strand"]
    assert time.process_time() - start_time < 20
    assert (strand_ids.to_numpy() == ping_index // 139).all()


def test_vessels_sharing_an_mmsi_get_separate_tracks(spark, tmp_path, tiny_batches):
    # The vessels swap positions during a day-long reporting gap, so only their names distinguish them.
    rows = [
        make_message(
            ALFA,
            day * 86400 + second + vessel,
            second,
            20_000 * (vessel ^ day),
            vessel_name=f"TWIN {vessel}",
        )
        for day in (0, 1)
        for second in range(0, 7300, 60)
        for vessel in (0, 1)
    ]
    outlier = make_message(ALFA, 1000, north=-50_000, vessel_name="TWIN 0")
    single_vessel_rows = [
        make_message(ALFA, second - 86400, vessel_name="Twin 1 ")
        for second in (0, 60, 120)
    ]
    data_dir = write_data_set(
        tmp_path, [*single_vessel_rows, *rows, rows[5], outlier, make_message(BRAVO)]
    )
    result_df = queries.split_shared_mmsi_tracks(spark, data_dir)
    assert values(
        result_df.groupBy("track_no", "vessel_name").count(),
        "track_no",
        "vessel_name",
        "count",
    ) == [
        (1, "TWIN 1", len(rows) // 2 + 1),
        (1, "Twin 1 ", 3),
        (2, "TWIN 0", len(rows) // 2),
        (None, "TWIN 0", 1),
    ]


def test_split_tracks_have_plausible_speeds_and_preserve_row_count(spark, large_data):
    actual = records(
        queries.split_shared_mmsi_tracks(spark, large_data), "track_no", *TRACK
    )
    shared_mmsis = set(
        run_reference_sql("shared_mmsi_detection", large_data)["mmsi"].to_pylist()
    )
    screened_mmsis = run_reference_sql("screen_moving_vessels", large_data)[
        "mmsi"
    ].to_pylist()
    assert len(actual) == sum(mmsi in shared_mmsis for mmsi in screened_mmsis)
    assigned_rows = [row for row in actual if row["track_no"]]
    assert len(assigned_rows) > 0.97 * len(actual)
    assert {
        row["mmsi"] for row in assigned_rows if row["track_no"] == 2
    } == shared_mmsis
    for _, track in groupby(assigned_rows, key=itemgetter("track_no", "mmsi")):
        assert all(knots(*step) <= 60 for step in pairwise(track))


def test_resampling_takes_shortest_path_across_antimeridian(spark):
    rows = [make_message(ALFA, 30, lon=179.999), make_message(ALFA, 150, lon=-179.997)]
    positions = values(
        resample(to_tracks(to_pings(messages(spark, rows)))), "ts", "lon"
    )
    assert [abs(lon) for _, lon in positions] == pytest.approx([180, 179.998])
