"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from searoom.config import DEFAULT_STUDY
from searoom.encounters import bystanders, evidence
from searoom.feed.pings import to_pings
from searoom.feed.screening import screen_messages
from searoom.models import encounter_kinds
from searoom.plans.detection import Detection
from searoom.sources.csv_files import read_csv
from searoom.sources.tables import read_messages
from searoom.tracks.steps import clean_tracks
from tests.fleet import (
    ALFA,
    BRAVO,
    csv_text,
    make_encounter,
    make_message,
    write_data_set,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_screening_pushes_down_filters_and_prunes_columns(spark, small_data, plan_of):
    plan = plan_of(clean_tracks(screen_messages(read_messages(spark, small_data))))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    for predicate in (
        "(lat,54.0)",
        "(lon,16.0)",
        "(mmsi,200000000)",
        "(mobile_type,Class A)",
        "(sog,0.5)",
    ):
        assert predicate in pushed_filters
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 9


def test_timestamps_and_numbers_are_parsed_once(spark, tmp_path, plan_of):
    (tmp_path / "day.csv").write_text(csv_text([make_message(ALFA)]))
    plan = plan_of(screen_messages(read_csv(spark, str(tmp_path))).select("ts", "lat"))
    assert plan.count("gettimestamp") == 1
    assert not any(
        "try_cast" in line for line in plan.splitlines() if line.startswith("Condition")
    )


def test_duplicates_collapse_before_first_shuffle_and_tracks_are_partitioned_by_chunk(
    spark, small_data, plan_of
):
    plan = plan_of(clean_tracks(screen_messages(read_messages(spark, small_data))))
    shuffle_keys = [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert shuffle_keys[:2] == ["mmsi, ts, lat, lon, sog", "mmsi, _piece"]
    assert plan.index("partial_count") < plan.index("hashpartitioning")


def test_pair_detection_uses_equi_join_without_python_udfs(spark, small_data, plan_of):
    plan = plan_of(Detection.of_data_set(spark, small_data).pairs)
    assert "SortMergeJoin" in plan
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|SinglePartition|SortAggregate", plan
    )


@pytest.fixture(scope="module")
def encounters(spark, small_data):
    return Detection.of_data_set(spark, small_data).encounters


@pytest.mark.parametrize(
    "gather",
    [
        evidence.signal_retention,
        bystanders.witnesses,
        bystanders.responders,
        encounter_kinds._vessel_minutes,
    ],
)
def test_feed_is_filtered_by_broadcast_semi_join_before_any_shuffle(
    spark, small_data, encounters, capsys, gather
):
    gather(
        encounters, to_pings(read_messages(spark, small_data)), DEFAULT_STUDY
    ).explain()
    lines = capsys.readouterr().out.splitlines()
    scan_index = next(
        n for n, line in enumerate(lines) if "FileScan" in line and "ts_text" in line
    )
    downstream_op = next(
        line
        for line in lines[scan_index::-1]
        if re.search("Join|Exchange|Aggregate", line)
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", downstream_op)


def test_exploded_seconds_are_hash_aggregated_without_sorting(spark, tmp_path, capsys):
    detection = Detection.of_data_set(
        spark, write_data_set(tmp_path, make_encounter(ALFA, BRAVO, 40))
    )
    evidence.compute_synchronized_approach(
        detection.encounters, detection.tracks
    ).explain()
    lines = capsys.readouterr().out.splitlines()
    explode_indices = [
        n for n, line in enumerate(lines) if "Generate explode(sequence(from_s" in line
    ]
    assert explode_indices
    for explode_index in explode_indices:
        downstream_op = next(
            line
            for line in lines[explode_index::-1]
            if re.search("Sort|Exchange|Aggregate", line)
        )
        assert "HashAggregate" in downstream_op
